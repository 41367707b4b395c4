WITH history AS (
    SELECT m.archive, m.file_id, dataset, ref_year, f.modified_at, count(log_id) AS events,
        max(data_execucao) FILTER (
            nivel_log = 'SUCCESS' AND starts_with(mensagem, 'Processamento do arquivo finalizado')
        ) AS finished_at
    FROM source_manifest m
    JOIN landed_files f USING (file_id)
    LEFT JOIN load_log ON arquivo_origem = m.archive
    GROUP BY ALL
)
SELECT archive, file_id, dataset, ref_year,
    CASE WHEN finished_at IS NOT NULL THEN 'republished' WHEN events > 0 THEN 'unfinished'
        ELSE 'new' END AS reason
FROM history
WHERE (finished_at >= modified_at) IS NOT TRUE
