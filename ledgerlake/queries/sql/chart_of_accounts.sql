WITH weighted AS (
    SELECT *, count(ds_conta) OVER (PARTITION BY grupo_dfp_tratado, cd_conta, ds_conta) AS uses,
        string_split(cd_conta, '.') AS parts
    FROM consolidate_statements
), placed AS (
    SELECT *, [array_to_string(parts[:n], '.') FOR n IN range(1, len(parts))] AS ancestors
    FROM weighted
)
SELECT grupo_dfp_tratado, cd_conta, len(parts)::INTEGER AS depth, ancestors[-1] AS parent_code,
    ancestors, count(*) AS line_count, count(*) FILTER (is_leaf) AS leaf_lines,
    count(DISTINCT cnpj_cia) AS companies, count(DISTINCT ds_conta) AS label_count,
    first(ds_conta ORDER BY uses DESC, ds_conta) AS usual_label
FROM placed
GROUP BY ALL
