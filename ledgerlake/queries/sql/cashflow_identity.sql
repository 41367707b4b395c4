WITH sums AS (
    SELECT cnpj_cia, denom_cia, dt_refer,
        coalesce(sum(amount) FILTER (code <> '6.05'), 0) AS flows,
        coalesce(sum(amount) FILTER (code = '6.05'), 0) AS change,
        bool_or(rebuilt) AS reconstruido
    FROM account_totals
    WHERE statement = 'DFC' AND code SIMILAR TO '6\.0[1-5]'
    GROUP BY ALL
)
SELECT cnpj_cia, denom_cia, dt_refer,
    flows::DECIMAL(38, 2) AS soma_fluxos,
    change::DECIMAL(38, 2) AS variacao_caixa,
    (flows - change)::DECIMAL(38, 2) AS diferenca,
    reconstruido,
    CASE
        WHEN flows = 0 AND change = 0 THEN 'ZERADO'
        WHEN abs(flows - change) <= 1 THEN 'OK'
        WHEN reconstruido OR 100 * abs(flows - change) > abs(change) THEN 'DIVERGE'
        ELSE 'Efeito Cambial (6.04 implícito)'
    END AS status_identidade
FROM sums
