SELECT data_execucao::DATE AS log_date, nivel_log, count(*) AS event_count,
    count(*) FILTER (
        nivel_log = 'SUCCESS' AND starts_with(mensagem, 'Processamento do arquivo finalizado')
    ) AS finishing,
    count(*) FILTER (schema_drift_detectado) AS drifts,
    max(data_execucao) AS last_event
FROM load_log
GROUP BY ALL
