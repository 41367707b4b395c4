WITH counts AS (
    SELECT statement, count(cd_conta) AS total,
        count(cd_conta) - count(vl_conta_tratado) AS missing,
        count(*) FILTER (status_math IN ('DESEQUILIBRADO', 'INCONSISTENTE')) AS broken,
        count(*) FILTER (flag_reconstrucao) AS rebuilt,
        count(DISTINCT is_leaf) AS kinds
    FROM statement_types LEFT JOIN curated_lines USING (statement)
    GROUP BY ALL
), gates (statement, gate, metric, level) AS (
    SELECT statement, 'volume', missing,
        CASE WHEN total = 0 THEN 'FALHOU' WHEN missing > 0 THEN 'ATENÇÃO' END
    FROM counts
    UNION ALL
    SELECT statement, 'status', round(10000 * broken / greatest(total, 1)) / 100 AS share,
        CASE WHEN share > 5 THEN 'FALHOU' END
    FROM counts
    UNION ALL
    SELECT statement, 'rebuilt', round(10000 * rebuilt / greatest(total, 1)) / 100,
        CASE WHEN rebuilt = greatest(total, 1) THEN 'FALHOU'
            WHEN 2 * rebuilt > total THEN 'ATENÇÃO' END
    FROM counts
    UNION ALL
    SELECT statement, 'tree', kinds, CASE WHEN kinds < 2 THEN 'FALHOU' END FROM counts
)
SELECT statement, gate, metric::DECIMAL(20, 2) AS metric, coalesce(level, 'PASSOU') AS level
FROM gates
