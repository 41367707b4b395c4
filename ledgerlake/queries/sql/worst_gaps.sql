WITH listed AS (
    SELECT 'bp_unbalanced' AS list_name, * FROM root_balance_audit WHERE status_equacao <> 'OK'
    UNION ALL BY NAME
    SELECT if(status_identidade = 'DIVERGE', 'dfc_diverge', 'dfc_exchange') AS list_name, *
    FROM cashflow_identity
    WHERE status_identidade NOT IN ('OK', 'ZERADO')
)
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name
        ORDER BY abs(diferenca) DESC, cnpj_cia, dt_refer, denom_cia NULLS LAST) AS place,
    cnpj_cia, denom_cia, dt_refer, diferenca
FROM listed
QUALIFY list_name <> 'bp_unbalanced' OR place <= 20
