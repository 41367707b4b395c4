WITH kept AS (
    SELECT *, coalesce(vl_conta_tratado, 0) AS amount, [cnpj_cia, dt_refer, versao] AS filing
    FROM latest_lines
    WHERE _origem_tabela SIMILAR TO '.*_bp[ap]_con' AND vl_conta_tratado IS DISTINCT FROM 0
        AND cnpj_cia IN (SELECT cnpj_cia FROM eligible_companies)
), leaves AS (
    SELECT *
    FROM kept p
    ANTI JOIN kept d ON d.filing = p.filing AND starts_with(d.cd_conta, p.cd_conta || '.')
    WHERE grupo_dfp_tratado = 'BP'
), summed AS (
    SELECT *,
        (SELECT sum(d.amount) FROM leaves d
         WHERE d.filing = p.filing AND starts_with(d.cd_conta, p.cd_conta || '.')) AS leaf_sum
    FROM kept p
    WHERE grupo_dfp_tratado = 'BP'
), repaired AS (
    SELECT *, if(abs(vl_conta_tratado - leaf_sum) > 1, leaf_sum, amount) AS total FROM summed
)
SELECT cnpj_cia, dt_refer, versao,
    sum(total) FILTER (cd_conta SIMILAR TO '1\.\d+') AS ativo,
    sum(total) FILTER (cd_conta SIMILAR TO '2\.\d+') AS passivo,
    ativo - passivo AS gap,
    CASE abs(gap) < 2 WHEN true THEN 'BALANCEADO' WHEN false THEN 'DESEQUILIBRADO'
        ELSE 'SEM_DADOS' END AS status_math
FROM repaired
GROUP BY cnpj_cia, dt_refer, versao
