WITH roots AS (
    SELECT cnpj_cia, denom_cia, dt_refer,
        coalesce(max(amount) FILTER (code = '1'), 0) AS assets,
        coalesce(max(amount) FILTER (code = '2'), 0) AS claims
    FROM account_totals
    WHERE statement = 'BP'
    GROUP BY ALL
)
SELECT * EXCLUDE (assets, claims),
    assets::DECIMAL(38, 2) AS total_ativo,
    claims::DECIMAL(38, 2) AS total_passivo,
    (assets - claims)::DECIMAL(38, 2) AS diferenca,
    if(assets - claims BETWEEN -0.01 AND 0.01, 'OK', 'DESBALANCEADO') AS status_equacao
FROM roots
