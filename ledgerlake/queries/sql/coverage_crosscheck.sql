WITH periods AS (
    SELECT list(DISTINCT statement ORDER BY statement) AS filed
    FROM curated_lines
    WHERE statement <> 'DFC'
    GROUP BY cnpj_cia, dt_refer
), situations (situacao, filed) AS (
    VALUES ('Só no BP (sem DRE)', ['BP']), ('Só na DRE (sem BP)', ['DRE']),
        ('Presentes em ambos', ['BP', 'DRE'])
)
SELECT situacao, count(periods.filed) AS qtd_pares
FROM situations LEFT JOIN periods USING (filed)
GROUP BY ALL
