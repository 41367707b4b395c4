SELECT cnpj_cia, dt_refer, above.cd_conta, above.vl_conta_tratado AS vl_pai,
    above.flag_reconstrucao AS pai_reconstruido, sum(below.vl_conta_tratado) AS soma_filhos
FROM income_statement above JOIN income_statement below USING (cnpj_cia, dt_refer)
WHERE starts_with(below.cd_conta, above.cd_conta || '.')
    AND below.cd_conta_qtd_digitos - above.cd_conta_qtd_digitos = 2
GROUP BY ALL
