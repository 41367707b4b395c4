WITH cases (audit, cnpj_cia, denom_cia, dt_refer, verdict, gap) AS (
    SELECT 'root_balance_audit', cnpj_cia, denom_cia, dt_refer, status_equacao, diferenca
    FROM root_balance_audit
    UNION ALL
    SELECT 'cashflow_identity', cnpj_cia, denom_cia, dt_refer, status_identidade, diferenca
    FROM cashflow_identity
    UNION ALL
    SELECT 'cash_reconciliation', cnpj_cia, denom_cia, dt_refer, diagnostico,
        dfc_6_05_02 - bp_1_01_01
    FROM cash_reconciliation
)
SELECT audit, cnpj_cia, denom_cia, dt_refer, verdict,
    if(regexp_matches(verdict, '^(DESBALANCEADO|DIVERGE|DFC supera)'), 'failure', 'info') AS severity,
    gap::DECIMAL(38, 2) AS gap
FROM cases
WHERE severity = 'failure' OR regexp_matches(verdict, '^(Efeito|CPC 03|CPC 31|Caixa restrito)')
