WITH tallies AS (
    SELECT 'root_balance_audit' AS audit, status_equacao AS verdict, 1 AS n FROM root_balance_audit
    UNION ALL SELECT 'vertical_integrity', status_par, qtd FROM vertical_integrity
    UNION ALL SELECT 'cashflow_identity', status_identidade, 1 FROM cashflow_identity
    UNION ALL SELECT 'cash_reconciliation', diagnostico, 1 FROM cash_reconciliation
)
SELECT audit, verdict, sum(n)::BIGINT AS n,
    100 * sum(n) / sum(sum(n)) OVER (PARTITION BY audit) AS pct
FROM tallies
GROUP BY audit, verdict
