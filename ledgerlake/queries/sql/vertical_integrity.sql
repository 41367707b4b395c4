SELECT if(vl_pai - soma_filhos BETWEEN -1000 AND 1000, 'OK', 'DESBALANCEADO') AS status_par,
    pai_reconstruido, count(*) AS qtd
FROM parent_child_pairs
GROUP BY ALL
