WITH flagged AS (
    SELECT * FROM cashflow_identity WHERE status_identidade = 'Efeito Cambial (6.04 implícito)'
)
SELECT cnpj_cia, dt_refer, cd_conta, ds_conta, vl_conta_tratado::DECIMAL(38, 2) AS valor,
    flag_reconstrucao
FROM cashflow_statement SEMI JOIN flagged USING (cnpj_cia, dt_refer)
WHERE cd_conta SIMILAR TO '6\.0[1-5]|6\.05\.0[12]'
