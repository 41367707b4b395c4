WITH kept AS (
    SELECT *
    FROM latest_lines
    WHERE cnpj_cia IN (SELECT cnpj_cia FROM universe_rows) AND vl_conta_tratado IS DISTINCT FROM 0
)
SELECT *,
    NOT EXISTS (
        SELECT 1 FROM kept d
        WHERE d.cnpj_cia = p.cnpj_cia AND d.dt_refer = p.dt_refer AND d.versao = p.versao
            AND starts_with(d.cd_conta, p.cd_conta || '.')
    ) AS is_leaf
FROM kept p
