WITH counts AS (
    SELECT dimension, dim_value, count(*) AS n
    FROM universe_rows UNPIVOT INCLUDE NULLS (
        dim_value FOR dimension IN (setor_ativ, uf, controle_acionario, categ_reg))
    GROUP BY ALL
)
SELECT *,
    (round_even(1000 * n / sum(n) OVER (PARTITION BY dimension), 0) / 10)::DECIMAL(4, 1) AS pct,
    n || '  (' || pct || '%)' AS label,
    rank() OVER (PARTITION BY dimension ORDER BY n DESC)::INTEGER AS size_rank
FROM counts
