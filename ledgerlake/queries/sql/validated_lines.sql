-- Every raw line with its first unusable column, if any.
SELECT *,
    CASE
        WHEN cnpj_cia IS NULL THEN 'cnpj_cia'
        WHEN (TRY_CAST(dt_refer AS DATE)::VARCHAR = dt_refer AND length(dt_refer) = 10) IS NOT TRUE
            THEN 'dt_refer'
        WHEN dt_fim_exerc IS DISTINCT FROM TRY_CAST(dt_fim_exerc AS DATE)::VARCHAR
            OR length(dt_fim_exerc) <> 10 THEN 'dt_fim_exerc'
        WHEN regexp_full_match(versao, '[1-9]\d{0,8}') IS NOT TRUE THEN 'versao'
        WHEN regexp_full_match(cd_conta, '\d+(\.\d+)*') IS NOT TRUE THEN 'cd_conta'
        WHEN NOT regexp_full_match(trim(vl_conta, ' '), '|nan|-?\d{1,15}(\.\d{1,10})?')
            THEN 'vl_conta'
    END AS failed_column
FROM raw_lines
