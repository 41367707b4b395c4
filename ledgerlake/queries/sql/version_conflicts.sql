WITH heads AS (
    SELECT DISTINCT _origem_tabela, cnpj_cia, dt_refer, versao::INTEGER AS number,
        max(number) OVER (PARTITION BY cnpj_cia, dt_refer) AS newest
    FROM latest_lines
)
SELECT cnpj_cia, dt_refer, newest, min(number) AS oldest, count(*)::INTEGER AS sources,
    list(_origem_tabela ORDER BY _origem_tabela) FILTER (number < newest) AS behind
FROM heads
GROUP BY ALL
HAVING oldest < newest
