SELECT statement, status_math, count(*) AS qtd_linhas,
    count(DISTINCT [cnpj_cia, dt_refer]) AS qtd_empresa_data,
    (round(10000 * count(*) / max(all_lines)) / 100)::DECIMAL(5, 2) AS pct_total
FROM weighted_lines
GROUP BY ALL
