SELECT * EXCLUDE (metadata_data_carga, metadata_arquivo_origem) FROM universe_rows
