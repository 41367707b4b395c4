WITH counts AS (
    SELECT setor_ativ, dt_refer_ano, status_math,
        count(DISTINCT [cnpj_cia, dt_refer, versao]) AS filings,
        count(DISTINCT cnpj_cia) AS companies
    FROM balance_sheet
    GROUP BY ALL
)
SELECT *,
    (round(10000 * filings / sum(filings) OVER (PARTITION BY setor_ativ, dt_refer_ano)) / 100)
        ::DECIMAL(5, 2) AS pct
FROM counts
