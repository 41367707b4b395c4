WITH periods AS (
    SELECT cnpj_cia, dt_refer, dt_refer_ano,
        sum(vl_conta_tratado) FILTER (cd_conta = '6.05.01') AS opening,
        coalesce(sum(vl_conta_tratado) FILTER (cd_conta = '6.05'), 0) AS movement,
        sum(vl_conta_tratado) FILTER (cd_conta = '6.05.02') AS closing
    FROM cashflow_statement
    GROUP BY ALL
)
SELECT p.* EXCLUDE (dt_refer_ano), e.closing AS previous_closing,
    CASE abs(p.opening + p.movement - p.closing) < 2
        WHEN true THEN 'CONSISTENTE' WHEN false THEN 'INCONSISTENTE' ELSE 'SEM_DADOS'
    END AS roll_status,
    CASE abs(p.opening - e.closing) < 2
        WHEN true THEN 'CONSISTENTE' WHEN false THEN 'INCONSISTENTE' ELSE 'SEM_DADOS'
    END AS link_status
FROM periods p
LEFT JOIN periods e
    ON e.cnpj_cia = p.cnpj_cia AND e.dt_refer_ano + 1 = p.dt_refer_ano
    AND e.dt_refer[5:] = p.dt_refer[5:]
