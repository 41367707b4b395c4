WITH repeated AS (
    SELECT cnpj_cia, count(*) AS copies, count(*) FILTER (NOT real_estate) AS eligible_rows,
        count(DISTINCT [setor_ativ]) AS sectors
    FROM universe_rows
    WHERE cnpj_cia IS NOT NULL
    GROUP BY ALL
    HAVING copies > 1
)
SELECT cnpj_cia, copies AS universe_rows, eligible_rows, sectors,
    count(cd_conta) AS line_count,
    count(cd_conta) * copies AS legacy_consolidated,
    count(*) FILTER (grupo_dfp_tratado IN ('BP', 'DRE', 'DFC')) * copies * eligible_rows
        AS legacy_curated
FROM repeated LEFT JOIN consolidate_statements USING (cnpj_cia)
GROUP BY cnpj_cia, copies, eligible_rows, sectors
