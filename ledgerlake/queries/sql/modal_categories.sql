SELECT dimension, dim_value, n, 100 * n / sum(n) OVER (PARTITION BY dimension) AS pct
FROM universe_distributions
WHERE dimension <> 'categ_reg'
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY n DESC, dim_value NULLS LAST) = 1
