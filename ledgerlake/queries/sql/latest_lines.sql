SELECT *
FROM current_year_lines
QUALIFY versao::INTEGER
    = max(versao::INTEGER) OVER (PARTITION BY _origem_tabela, cnpj_cia, dt_refer)
