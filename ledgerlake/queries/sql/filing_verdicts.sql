SELECT 'BP' AS statement, cnpj_cia, dt_refer, versao, status_math FROM balance_status
UNION ALL SELECT 'DRE', cnpj_cia, dt_refer, versao, status_math FROM income_status
UNION ALL SELECT 'DFC', cnpj_cia, dt_refer, versao, status_math FROM cashflow_status
