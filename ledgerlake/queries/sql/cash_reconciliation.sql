WITH compared AS (
    SELECT f.cnpj_cia, f.denom_cia, f.dt_refer, f.amount AS closing, f.rebuilt,
        coalesce(sum(b.amount) FILTER (b.code = '1.01.01'), max(0) FILTER (b.code = '1.01.02'))
            AS cash,
        coalesce(sum(b.amount) FILTER (b.code = '1.01.02'), 0) AS invested
    FROM account_totals f
    LEFT JOIN account_totals b
        ON b.statement = 'BP' AND b.cnpj_cia = f.cnpj_cia AND b.dt_refer = f.dt_refer
    WHERE f.statement = 'DFC' AND f.code = '6.05.02'
    GROUP BY ALL
), measured AS (
    SELECT *, closing - cash AS surplus FROM compared
)
SELECT cnpj_cia, denom_cia, dt_refer,
    closing::DECIMAL(38, 2) AS dfc_6_05_02,
    cash::DECIMAL(38, 2) AS bp_1_01_01,
    invested::DECIMAL(38, 2) AS bp_1_01_02,
    (cash + invested)::DECIMAL(38, 2) AS bp_teto_cpc03,
    rebuilt AS dfc_reconstruido,
    CASE
        WHEN cash IS NULL THEN 'SEM BP'
        WHEN surplus BETWEEN -1000 AND 1000 THEN 'Idêntico a 1.01.01'
        WHEN surplus > 0 AND surplus - invested <= 1000 THEN 'CPC 03 válido (CDB/LFT em 1.01.02)'
        WHEN surplus < 0 THEN 'Caixa restrito no BP'
        WHEN surplus > 0 AND NOT rebuilt THEN 'CPC 31/IFRS 5 (grupos a venda)'
        WHEN surplus > 0 THEN 'DFC supera teto — dado RECONSTRUÍDO'
        ELSE 'Verificar'
    END AS diagnostico
FROM measured
