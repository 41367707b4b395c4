SELECT statement, flag_reconstrucao, flag_normalizacao, count(*) AS qtd_linhas,
    (round(10000 * count(*) / max(all_lines)) / 100)::DECIMAL(5, 2) AS pct_total
FROM weighted_lines
GROUP BY ALL
