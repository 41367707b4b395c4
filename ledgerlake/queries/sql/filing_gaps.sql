WITH spans AS (
    SELECT cnpj_cia, min(dt_refer_ano) AS first_year, max(dt_refer_ano) AS last_year
    FROM curated_lines
    GROUP BY ALL
), years AS (
    SELECT *, unnest(generate_series(first_year, last_year))::INTEGER AS dt_refer_ano FROM spans
), expected AS (
    SELECT *, unnest(['BP', 'DRE', 'DFC']) AS statement FROM years
)
SELECT cnpj_cia, dt_refer_ano AS missing_year, statement, first_year, last_year,
    count(*) OVER (PARTITION BY cnpj_cia, dt_refer_ano) = 3 AS whole_year
FROM expected ANTI JOIN curated_lines USING (cnpj_cia, dt_refer_ano, statement)
