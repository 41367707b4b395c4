SELECT cnpj_cia, dt_refer, versao,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '3.01') AS receita,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '3.02') AS custo,
    sum(coalesce(vl_conta_tratado, 0)) FILTER (cd_conta = '3.03') AS lucro_bruto,
    receita + custo - lucro_bruto AS gap,
    CASE abs(gap) < 2 WHEN true THEN 'CONSISTENTE' WHEN false THEN 'INCONSISTENTE'
        ELSE 'SEM_DADOS' END AS status_math
FROM labelled_lines
WHERE statement = 'DRE'
GROUP BY cnpj_cia, dt_refer, versao
