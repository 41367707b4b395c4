-- The twenty checks of the three scorecards.
WITH offences (statement, check_no, check_name, metric) AS (
    SELECT 'BP', 2, 'equation', count(*) FROM root_balance_audit WHERE status_equacao <> 'OK'
    UNION ALL
    SELECT 'DRE', 2, 'cascade', coalesce(sum(qtd), 0)
    FROM vertical_integrity WHERE status_par <> 'OK' AND NOT pai_reconstruido
    UNION ALL
    SELECT 'DFC', 2, 'equation', count(*) FROM cashflow_identity WHERE status_identidade = 'DIVERGE'
    UNION ALL
    SELECT statement, 6, 'duplicates', count(ocorrencias)
    FROM statement_types LEFT JOIN duplicate_lines USING (statement) GROUP BY statement
    UNION ALL
    SELECT 'DRE', 7, 'coverage', sum(qtd_pares) FROM coverage_crosscheck WHERE situacao LIKE 'Só%'
    UNION ALL
    SELECT 'DFC', 7, 'reconciliation', count(*)
    FROM cash_reconciliation WHERE diagnostico LIKE 'DFC supera%'
), checks AS (
    SELECT *, metric = 0 AS passed FROM offences
    UNION ALL
    SELECT statement, list_position(['volume', NULL, 'status', 'rebuilt', 'tree'], gate), gate,
        metric, if(gate = 'rebuilt', level <> 'FALHOU', level = 'PASSOU')
    FROM quality_gates
)
SELECT * REPLACE (metric::DECIMAL(20, 2) AS metric),
    bool_and(passed) OVER (PARTITION BY statement) AS approved
FROM checks
