SELECT _origem_tabela, cnpj_cia, dt_refer, versao, cd_conta, ds_conta, vl_conta_tratado
FROM latest_lines
