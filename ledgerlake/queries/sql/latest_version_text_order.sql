SELECT _origem_tabela, cnpj_cia, dt_refer, versao, cd_conta, ds_conta, vl_conta_tratado,
    versao::INTEGER < max(versao::INTEGER) OVER period AS superseded
FROM current_year_lines
WINDOW period AS (PARTITION BY _origem_tabela, cnpj_cia, dt_refer)
QUALIFY versao = max(versao) OVER period
