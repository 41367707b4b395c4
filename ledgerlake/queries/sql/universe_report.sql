WITH counts AS (
    SELECT (SELECT count(*) FROM cad_cia_aberta) AS registry_rows,
        count(*) AS selected,
        count(DISTINCT [setor_ativ]) AS sectors,
        count(DISTINCT [uf]) AS states,
        count(DISTINCT [controle_acionario]) AS control_types,
        count(DISTINCT [categ_reg]) AS categories
    FROM universe_rows
)
SELECT registry_rows, selected, registry_rows - selected AS excluded,
    (round_even(1000 * selected / nullif(registry_rows, 0), 0) / 10)::DECIMAL(4, 1) AS pct_selected,
    sectors, states, control_types, categories
FROM counts
