WITH cases AS (
    SELECT *, if(dfc_reconstruido, 0, 1) AS priority, abs(dfc_6_05_02 - bp_1_01_01) AS gap
    FROM cash_reconciliation
    WHERE diagnostico IN ('DFC supera teto — dado RECONSTRUÍDO', 'CPC 31/IFRS 5 (grupos a venda)')
)
SELECT priority,
    row_number() OVER (
        PARTITION BY priority ORDER BY gap DESC, cnpj_cia, dt_refer, denom_cia NULLS LAST) AS place,
    cnpj_cia, denom_cia, dt_refer, dfc_6_05_02, bp_1_01_01, bp_teto_cpc03, gap
FROM cases
QUALIFY priority = 0 OR place <= 10
