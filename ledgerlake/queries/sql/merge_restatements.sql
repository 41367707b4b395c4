WITH early AS (
    SELECT 'layer_01_bronze.' || source_table AS _origem_tabela, cnpj_cia, dt_refer, versao,
        cd_conta, vl_conta, escala_moeda
    FROM validated_lines
    WHERE failed_column IS NULL AND metadata_data_carga < '2025-05-15' AND ordem_exerc = 'ÚLTIMO'
        AND (source_table <> 'dfp_cia_aberta_dmpl_con'
            OR coluna_df ILIKE 'Patrim%nio%L%quido%Consolidado')
    QUALIFY rank() OVER (
        PARTITION BY source_table, cnpj_cia, dt_refer ORDER BY TRY_CAST(versao AS INTEGER) DESC) = 1
), base AS (
    SELECT DISTINCT _origem_tabela, cnpj_cia, dt_refer, versao AS base_versao
    FROM early e
    JOIN current_year_lines c USING (_origem_tabela, cnpj_cia, dt_refer, versao, cd_conta)
    WHERE e.vl_conta IS NOT DISTINCT FROM c.vl_conta
        AND e.escala_moeda IS NOT DISTINCT FROM c.escala_moeda
        AND vl_conta_tratado IS DISTINCT FROM 0
)
SELECT _origem_tabela, cnpj_cia, dt_refer, versao,
    count(*) AS line_count,
    count(*) FILTER (is_leaf) AS leaves,
    coalesce(sum(vl_conta_tratado), 0) AS total,
    CASE base_versao = versao WHEN true THEN 'kept' WHEN false THEN 'replaced' ELSE 'inserted' END
        AS outcome
FROM consolidate_statements LEFT JOIN base USING (_origem_tabela, cnpj_cia, dt_refer)
GROUP BY ALL
