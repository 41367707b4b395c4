-- The eligible companies' lines of the three curated statements, with sector and canonical label.
SELECT c.* REPLACE (coalesce(d.canonical, c.ds_conta) AS ds_conta),
    c.grupo_dfp_tratado AS statement,
    c.ds_conta AS ds_conta_reportada,
    d.canonical IS NOT NULL AS flag_normalizacao,
    e.setor_ativ
FROM consolidate_statements c
JOIN (SELECT cnpj_cia, min(setor_ativ) AS setor_ativ FROM eligible_companies GROUP BY ALL) e
    ON e.cnpj_cia = c.cnpj_cia
LEFT JOIN label_dictionary d ON d.statement = c.grupo_dfp_tratado AND d.reported = c.ds_conta
WHERE c.grupo_dfp_tratado IN ('BP', 'DRE', 'DFC')
