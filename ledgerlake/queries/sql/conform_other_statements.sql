SELECT cnpj_cia, NULL::VARCHAR AS setor_ativ, dt_refer, dt_refer_tratado, dt_refer_ano, versao,
    denom_cia, cd_cvm, grupo_dfp_tratado, dt_fim_exerc_tratado, dt_fim_exerc_ano, cd_conta,
    cd_conta_qtd_digitos, ds_conta, NULL::VARCHAR AS ds_conta_reportada,
    false AS flag_normalizacao, false AS flag_reconstrucao, 'NAO_APLICAVEL' AS status_math,
    cd_conta || coalesce(' - ' || ds_conta, '') AS conta_nome_completo, vl_conta_tratado,
    st_conta_fixa, NULL::VARCHAR AS st_conta_fixa_reportada, is_leaf,
    NULL::VARCHAR AS ds_nivel_1, NULL::VARCHAR AS ds_nivel_2, NULL::VARCHAR AS ds_nivel_3,
    NULL::VARCHAR AS ds_nivel_4, NULL::VARCHAR AS ds_nivel_5, _origem_tabela
FROM consolidate_statements
WHERE grupo_dfp_tratado IN ('DRA', 'DMPL', 'DVA')
