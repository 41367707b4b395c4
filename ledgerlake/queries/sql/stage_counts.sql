WITH sightings (source_table, stage) AS (
    SELECT source_table, 1 FROM raw_lines
    UNION ALL SELECT _origem_tabela, 2 FROM typed_lines
    UNION ALL SELECT _origem_tabela, 3 FROM current_year_lines
    UNION ALL SELECT _origem_tabela, 4 FROM latest_lines
    UNION ALL SELECT _origem_tabela, 5 FROM latest_lines SEMI JOIN universe_rows USING (cnpj_cia)
    UNION ALL SELECT _origem_tabela, 6 FROM consolidate_statements
)
SELECT split_part(source_table, '.', -1) AS source_table,
    count(*) FILTER (stage = 1) AS raw_rows,
    count(*) FILTER (stage = 2) AS well_formed,
    count(*) FILTER (stage = 3) AS current_exercise,
    count(*) FILTER (stage = 4) AS latest_version,
    count(*) FILTER (stage = 5) AS in_universe,
    count(*) FILTER (stage = 6) AS nonzero
FROM sightings
GROUP BY ALL
