-- Typed lines, with the changes in equity reduced to their grand-total column.
SELECT * EXCLUDE (coluna_df)
FROM typed_lines
WHERE NOT contains(_origem_tabela, 'dmpl') OR coluna_df ILIKE 'Patrim%nio%L%quido%Consolidado'
