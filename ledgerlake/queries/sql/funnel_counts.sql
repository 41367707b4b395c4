-- The selection funnel without its two free-text columns.
WITH stages AS (
    SELECT stage::INTEGER AS stage,
        (SELECT count(*) FROM registry_tests WHERE NOT list_contains(tests[:stage], false)) AS n
    FROM range(9) AS numbers (stage)
)
SELECT stage, n,
    coalesce(lag(n) OVER (ORDER BY stage) - n, 0) AS excluidas,
    100 * n / nullif(max(n) OVER (), 0) AS pct_initial
FROM stages
