WITH RECURSIVE ties AS (
    SELECT grupo_dfp_tratado, cd_conta, ds_conta
    FROM consolidate_statements
    WHERE st_conta_fixa = 'S' AND length(ds_conta) BETWEEN 1 AND 100
    GROUP BY grupo_dfp_tratado, cd_conta, ds_conta
    HAVING count(DISTINCT cnpj_cia) >= 2
), reach AS (
    SELECT grupo_dfp_tratado, ds_conta, ds_conta AS other FROM ties
    UNION
    SELECT r.grupo_dfp_tratado, r.ds_conta, b.ds_conta
    FROM reach r
    JOIN ties a ON a.grupo_dfp_tratado = r.grupo_dfp_tratado AND a.ds_conta = r.other
    JOIN ties b ON b.grupo_dfp_tratado = r.grupo_dfp_tratado AND b.cd_conta = a.cd_conta
)
SELECT r.grupo_dfp_tratado, r.ds_conta, min(r.other) AS group_label,
    count(DISTINCT r.other) AS label_count, count(DISTINCT t.cd_conta) AS code_count
FROM reach r JOIN ties t ON t.grupo_dfp_tratado = r.grupo_dfp_tratado AND t.ds_conta = r.other
GROUP BY ALL
