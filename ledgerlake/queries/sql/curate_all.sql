WITH steps (step_no, step, table_name) AS (
    VALUES (1, 'empresas', 'n0_empresas_selecionadas'), (2, 'consolidar', 'n0_dfp_cia_aberta'),
        (3, 'bp', 'n1_bp'), (4, 'dre', 'n1_dre'), (5, 'dfc', 'n1_dfc')
), stored AS (
    SELECT 'empresas' AS step, cnpj_cia, NULL AS is_leaf, NULL AS amount FROM eligible_companies
    UNION ALL SELECT 'consolidar', cnpj_cia, is_leaf, vl_conta_tratado FROM consolidate_statements
    UNION ALL SELECT lower(statement), cnpj_cia, is_leaf, vl_conta_tratado FROM curated_lines
)
SELECT step_no, step, table_name,
    count(stored.step) AS row_count,
    count(DISTINCT cnpj_cia) AS companies,
    if(step_no > 1, count(*) FILTER (is_leaf), NULL) AS leaves,
    if(step_no > 1, coalesce(sum(amount), 0), NULL) AS total
FROM steps LEFT JOIN stored USING (step)
GROUP BY step_no, step, table_name
