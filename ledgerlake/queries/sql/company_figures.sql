WITH lines AS (
    SELECT *, statement || ' ' || cd_conta AS account, vl_conta_tratado AS amount FROM curated_lines
)
SELECT cnpj_cia, dt_refer, dt_refer_ano, setor_ativ,
    sum(amount) FILTER (account = 'BP 1') AS total_assets,
    sum(amount) FILTER (account = 'BP 1.01') AS current_assets,
    sum(amount) FILTER (account = 'BP 2.01') AS current_liabilities,
    sum(amount) FILTER (account = 'BP 2.02') AS noncurrent_liabilities,
    sum(amount) FILTER (account = 'BP 2.03') AS equity,
    sum(amount) FILTER (account = 'DRE 3.01') AS revenue,
    sum(amount) FILTER (account = 'DRE 3.03') AS gross_profit,
    sum(amount) FILTER (account = 'DRE 3.11') AS net_income,
    sum(amount) FILTER (account = 'DFC 6.01') AS operating_cash_flow,
    sum(amount) FILTER (account = 'DFC 6.05.02') AS closing_cash,
    count(DISTINCT statement) = 3 AND bool_and(status_math IN ('BALANCEADO', 'CONSISTENTE'))
        AS validated
FROM lines
GROUP BY ALL
