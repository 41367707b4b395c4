-- Labelled lines after parent repair, which only the balance sheet gets.
WITH summed AS (
    SELECT p.*, p.vl_conta_tratado AS reported,
        (SELECT sum(coalesce(d.vl_conta_tratado, 0)) FROM labelled_lines d
         WHERE d.cnpj_cia = p.cnpj_cia AND d.dt_refer = p.dt_refer AND d.versao = p.versao
            AND d.statement = p.statement AND d.statement = 'BP' AND d.is_leaf
            AND starts_with(d.cd_conta, p.cd_conta || '.')) AS leaf_sum
    FROM labelled_lines p
)
SELECT * EXCLUDE (vl_conta_tratado),
    (abs(reported - leaf_sum) > 1) IS TRUE AS flag_reconstrucao,
    if(flag_reconstrucao, leaf_sum, reported)::DECIMAL(28, 10) AS vl_conta_tratado
FROM summed
