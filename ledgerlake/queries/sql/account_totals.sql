-- One row per statement, named period and account code.
SELECT statement, cnpj_cia, denom_cia, dt_refer, cd_conta AS code,
    sum(vl_conta_tratado) AS amount, bool_or(flag_reconstrucao) AS rebuilt
FROM curated_lines
GROUP BY ALL
