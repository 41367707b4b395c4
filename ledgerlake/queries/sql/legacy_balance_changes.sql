WITH ranked AS (
    SELECT *, [cnpj_cia, dt_refer, versao] AS filing
    FROM current_year_lines SEMI JOIN eligible_companies USING (cnpj_cia)
    QUALIFY versao = max(versao) OVER (PARTITION BY _origem_tabela, cnpj_cia, dt_refer)
), kept AS (
    SELECT * FROM ranked WHERE vl_conta_tratado IS DISTINCT FROM 0
), child_sums AS (
    SELECT filing, regexp_extract(cd_conta, '^(.*)\.\d+$', 1) AS cd_conta,
        coalesce(sum(vl_conta_tratado), 0) AS child_sum
    FROM kept p
    ANTI JOIN kept d ON d.filing = p.filing AND starts_with(d.cd_conta, p.cd_conta || '.')
    WHERE grupo_dfp_tratado = 'BP'
    GROUP BY ALL
), overwritten AS (
    SELECT cnpj_cia, dt_refer, versao, cd_conta,
        if(bool_or(abs(vl_conta_tratado - child_sum) > 1) OVER (PARTITION BY cd_conta),
            child_sum, vl_conta_tratado) AS amount
    FROM kept LEFT JOIN child_sums USING (filing, cd_conta)
    WHERE grupo_dfp_tratado = 'BP'
), legacy AS (
    SELECT cnpj_cia, dt_refer, versao,
        sum(coalesce(amount, 0)) FILTER (cd_conta SIMILAR TO '1\.\d+')
            - sum(coalesce(amount, 0)) FILTER (cd_conta SIMILAR TO '2\.\d+') AS legacy_gap,
        CASE abs(legacy_gap) < 2 WHEN true THEN 'BALANCEADO' WHEN false THEN 'DESEQUILIBRADO'
            ELSE 'SEM_DADOS' END AS legacy_status
    FROM overwritten
    GROUP BY cnpj_cia, dt_refer, versao
)
SELECT cnpj_cia, dt_refer, versao, gap, status_math, legacy_gap, legacy_status
FROM balance_status FULL JOIN legacy USING (cnpj_cia, dt_refer, versao)
WHERE status_math IS DISTINCT FROM legacy_status
