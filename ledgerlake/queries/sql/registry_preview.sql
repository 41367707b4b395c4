SELECT cnpj_cia, denom_social, sit, tp_merc, sit_emissor, setor_ativ, uf, controle_acionario
FROM cad_cia_aberta
ORDER BY ALL NULLS LAST
LIMIT 5
