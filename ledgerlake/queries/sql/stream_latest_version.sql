SELECT _origem_tabela, cnpj_cia, dt_refer, versao,
    count(*) AS line_count,
    count(*) - count(vl_conta_tratado) AS null_amounts,
    coalesce(sum(vl_conta_tratado), 0) AS total
FROM latest_lines
GROUP BY ALL
