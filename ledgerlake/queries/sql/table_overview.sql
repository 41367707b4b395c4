SELECT statement,
    count(cd_conta) AS total_linhas,
    count(DISTINCT cnpj_cia) AS total_empresas,
    count(DISTINCT dt_refer) AS total_periodos,
    min(dt_refer) AS periodo_mais_antigo,
    max(dt_refer) AS periodo_mais_recente,
    count(DISTINCT cd_conta) AS total_contas_distintas,
    count(cd_conta) - count(vl_conta_tratado) AS nulls_vl_conta
FROM statement_types LEFT JOIN curated_lines USING (statement)
GROUP BY ALL
