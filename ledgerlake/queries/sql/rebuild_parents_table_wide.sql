WITH balance AS (
    SELECT * FROM labelled_lines WHERE statement = 'BP'
), summed AS (
    SELECT cnpj_cia, dt_refer, versao, cd_conta, vl_conta_tratado AS reported,
        (SELECT sum(coalesce(d.vl_conta_tratado, 0)) FROM balance d
         WHERE d.cnpj_cia = p.cnpj_cia AND d.dt_refer = p.dt_refer AND d.versao = p.versao
            AND d.is_leaf
            AND regexp_extract(d.cd_conta, '^(.*)\.\d+$', 1) = p.cd_conta) AS child_sum
    FROM balance p
), flagged AS (
    SELECT *,
        bool_or(abs(reported - child_sum) > 1) OVER (PARTITION BY cd_conta) IS TRUE AS affected
    FROM summed
)
SELECT * EXCLUDE (affected),
    if(affected, child_sum, reported)::DECIMAL(28, 10) AS vl_conta_tratado,
    affected AS flag_reconstrucao
FROM flagged
