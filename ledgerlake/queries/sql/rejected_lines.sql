SELECT source_table, failed_column, cnpj_cia, dt_refer, dt_fim_exerc, versao, cd_conta, vl_conta,
    metadata_arquivo_origem
FROM validated_lines
WHERE failed_column IS NOT NULL
