SELECT cnpj_cia, dt_refer, versao,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta SIMILAR TO '1\.\d+') AS ativo,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta SIMILAR TO '2\.\d+') AS passivo,
    ativo - passivo AS gap,
    CASE abs(gap) < 2 WHEN true THEN 'BALANCEADO' WHEN false THEN 'DESEQUILIBRADO'
        ELSE 'SEM_DADOS' END AS status_math
FROM rebuild_parents
GROUP BY cnpj_cia, dt_refer, versao
