SELECT statement,
    row_number() OVER (
        PARTITION BY statement
        ORDER BY ocorrencias DESC, cnpj_cia, dt_refer, cd_conta, denom_cia NULLS LAST,
            ds_conta NULLS LAST)::INTEGER AS place,
    * EXCLUDE (statement)
FROM duplicate_lines
QUALIFY place <= 20
