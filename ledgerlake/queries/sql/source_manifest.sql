WITH years AS (
    SELECT DISTINCT folder, unnest(range(2010, 2026))::INTEGER AS ref_year FROM landed_files
), datasets AS (
    SELECT *, unnest(['dfp', 'itr', 'fre']) AS dataset FROM years
), expected AS (
    SELECT *, dataset || '_cia_aberta_' || ref_year || '.zip' AS file_name FROM datasets
    UNION SELECT folder, 0, 'cad', 'cad_cia_aberta.csv' FROM years
)
SELECT folder || '/' || file_name AS archive, dataset, ref_year,
    count(file_id) AS deliveries,
    count(file_id) > 0 AS landed,
    last(file_id ORDER BY modified_at, file_id) AS file_id
FROM expected LEFT JOIN landed_files USING (folder, file_name)
GROUP BY ALL
