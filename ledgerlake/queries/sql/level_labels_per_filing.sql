WITH pairs AS (
    SELECT statement, cnpj_cia, dt_refer, versao, c.cd_conta, p.ds_conta,
        len(string_split(p.cd_conta, '.')) AS depth
    FROM labelled_lines c JOIN labelled_lines p USING (statement, cnpj_cia, dt_refer, versao)
    WHERE starts_with(c.cd_conta || '.', p.cd_conta || '.')
)
SELECT statement, cnpj_cia, dt_refer, versao, cd_conta,
    max(ds_conta) FILTER (depth = 1) AS ds_nivel_1,
    max(ds_conta) FILTER (depth = 2) AS ds_nivel_2,
    max(ds_conta) FILTER (depth = 3) AS ds_nivel_3,
    max(ds_conta) FILTER (depth = 4) AS ds_nivel_4,
    max(ds_conta) FILTER (depth = 5) AS ds_nivel_5
FROM pairs
GROUP BY ALL
