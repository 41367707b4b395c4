SELECT setor_ativ, dt_refer_ano, regexp_extract(cd_conta, '^\d+(\.\d+)?') AS account_group,
    count(*) AS line_count, count(DISTINCT cnpj_cia) AS companies,
    coalesce(sum(vl_conta_tratado), 0) AS total
FROM balance_sheet
WHERE is_leaf
GROUP BY ALL
