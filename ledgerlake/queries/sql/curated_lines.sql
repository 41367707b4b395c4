-- The three curated statements together, with the statement type in front of their 29 columns.
SELECT statement, cnpj_cia, setor_ativ, dt_refer, dt_refer_tratado, dt_refer_ano, versao, denom_cia,
    cd_cvm, grupo_dfp_tratado, dt_fim_exerc_tratado, dt_fim_exerc_ano, cd_conta,
    cd_conta_qtd_digitos, ds_conta, ds_conta_reportada, flag_normalizacao, flag_reconstrucao,
    status_math, cd_conta || coalesce(' - ' || ds_conta, '') AS conta_nome_completo,
    vl_conta_tratado, st_conta_fixa,
    if(statement = 'BP', NULL, st_conta_fixa) AS st_conta_fixa_reportada, is_leaf,
    ds_nivel_1, ds_nivel_2, ds_nivel_3, ds_nivel_4, ds_nivel_5, _origem_tabela
FROM repaired_lines
JOIN filing_verdicts USING (statement, cnpj_cia, dt_refer, versao)
JOIN level_labels USING (statement, cd_conta)
