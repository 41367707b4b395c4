SELECT statement, is_leaf, count(*) AS qtd_linhas, count(DISTINCT cd_conta) AS contas_distintas,
    (round(10000 * count(*) / max(all_lines)) / 100)::DECIMAL(5, 2) AS pct_total
FROM weighted_lines
GROUP BY ALL
