WITH first_uses AS (
    SELECT statement, cd_conta, ds_conta, cnpj_cia, dt_refer
    FROM labelled_lines
    WHERE ds_conta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY statement, cd_conta, ds_conta ORDER BY cnpj_cia, dt_refer) = 1
), chosen AS (
    SELECT statement, cd_conta, ds_conta, len(string_split(cd_conta, '.')) AS depth
    FROM first_uses
    QUALIFY row_number() OVER (
        PARTITION BY statement, cd_conta ORDER BY cnpj_cia DESC, dt_refer DESC, ds_conta DESC) = 1
)
SELECT c.statement, c.cd_conta,
    any_value(ds_conta) FILTER (depth = 1) AS ds_nivel_1,
    any_value(ds_conta) FILTER (depth = 2) AS ds_nivel_2,
    any_value(ds_conta) FILTER (depth = 3) AS ds_nivel_3,
    any_value(ds_conta) FILTER (depth = 4) AS ds_nivel_4,
    any_value(ds_conta) FILTER (depth = 5) AS ds_nivel_5
FROM (SELECT DISTINCT statement, cd_conta FROM labelled_lines) c
LEFT JOIN chosen p
    ON p.statement = c.statement AND starts_with(c.cd_conta || '.', p.cd_conta || '.')
GROUP BY ALL
