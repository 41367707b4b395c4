WITH parsed AS (
    SELECT *,
        if(regexp_full_match(trim(vl_conta, ' '), '-?\d{1,15}(\.\d{1,10})?'),
            TRY_CAST(vl_conta AS DECIMAL(28, 10)), NULL) AS number
    FROM raw_lines
)
SELECT source_table, cnpj_cia, dt_refer, versao,
    count(*) AS line_count,
    count(*) - count(number) AS defaulted,
    count(*) FILTER (number <> 0) AS nonzero,
    coalesce(sum(number), 0) AS total
FROM parsed
GROUP BY ALL
