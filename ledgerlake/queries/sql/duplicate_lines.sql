SELECT DISTINCT statement, cnpj_cia, denom_cia, dt_refer, cd_conta, ds_conta,
    count(*) OVER (PARTITION BY statement, cnpj_cia, denom_cia, dt_refer, cd_conta, ds_conta)
        AS ocorrencias
FROM curated_lines
QUALIFY ocorrencias > 1
