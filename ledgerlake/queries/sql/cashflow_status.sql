SELECT cnpj_cia, dt_refer, versao,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '6.01') AS fco,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '6.02') AS fci,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '6.03') AS fcf,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '6.05') AS variacao,
    fco + fci + fcf - variacao AS gap,
    CASE abs(gap) < 2 WHEN true THEN 'CONSISTENTE' WHEN false THEN 'INCONSISTENTE'
        ELSE 'SEM_DADOS' END AS status_math
FROM labelled_lines
WHERE statement = 'DFC'
GROUP BY cnpj_cia, dt_refer, versao
