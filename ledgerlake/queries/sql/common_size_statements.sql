WITH accounts AS (
    SELECT statement, cnpj_cia, dt_refer, dt_refer_ano, cd_conta, sum(vl_conta_tratado) AS amount
    FROM curated_lines
    GROUP BY ALL
), based AS (
    SELECT a.*, if(statement = 'BP', total_assets, revenue) AS base
    FROM accounts a JOIN company_figures USING (cnpj_cia, dt_refer)
)
SELECT a.statement, a.cnpj_cia, a.dt_refer, a.cd_conta, a.amount,
    if(base > 0 AND a.cd_conta NOT LIKE '3.99%', a.amount / base, NULL) AS share,
    e.amount AS previous_amount,
    (a.amount - e.amount) / abs(nullif(e.amount, 0)) AS growth
FROM based a
LEFT JOIN accounts e
    ON (e.statement, e.cnpj_cia, e.cd_conta) = (a.statement, a.cnpj_cia, a.cd_conta)
    AND e.dt_refer_ano + 1 = a.dt_refer_ano AND e.dt_refer[5:] = a.dt_refer[5:]
