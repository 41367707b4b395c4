SELECT statement,
    count(*) FILTER (status_math IN ('BALANCEADO', 'CONSISTENTE')) AS passed,
    count(*) FILTER (status_math <> 'SEM_DADOS') AS total,
    count(*) FILTER (status_math = 'SEM_DADOS') AS unchecked,
    if(total = 0, 0, 100 * passed / total) AS pct
FROM statement_types LEFT JOIN filing_verdicts USING (statement)
GROUP BY statement
