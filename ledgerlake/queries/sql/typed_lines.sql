WITH usable AS (
    SELECT *, TRY_CAST(trim(vl_conta, ' ') AS DECIMAL(28, 10)) AS number
    FROM validated_lines
    WHERE failed_column IS NULL
)
SELECT cnpj_cia, dt_refer,
    TRY_CAST(dt_refer AS DATE) AS dt_refer_tratado,
    year(dt_refer_tratado)::INTEGER AS dt_refer_ano,
    versao, denom_cia, cd_cvm, grupo_dfp,
    CASE
        WHEN contains(upper(grupo_dfp), 'BALANÇO PATRIMONIAL') THEN 'BP'
        WHEN contains(upper(grupo_dfp), 'MUTAÇÕES DO PATRIMÔNIO') THEN 'DMPL'
        WHEN contains(upper(grupo_dfp), 'RESULTADO ABRANGENTE') THEN 'DRA'
        WHEN contains(upper(grupo_dfp), 'VALOR ADICIONADO') THEN 'DVA'
        WHEN contains(upper(grupo_dfp), 'FLUXO DE CAIXA') THEN 'DFC'
        WHEN contains(upper(grupo_dfp), 'DEMONSTRAÇÃO DO RESULTADO') THEN 'DRE'
        ELSE 'VALIDAR'
    END AS grupo_dfp_tratado,
    moeda, escala_moeda, ordem_exerc, dt_fim_exerc,
    TRY_CAST(dt_fim_exerc AS DATE) AS dt_fim_exerc_tratado,
    year(dt_fim_exerc_tratado)::INTEGER AS dt_fim_exerc_ano,
    cd_conta,
    len(regexp_extract_all(cd_conta, '\d'))::INTEGER AS cd_conta_qtd_digitos,
    ds_conta, vl_conta,
    if(contains(upper(escala_moeda), 'MIL') AND NOT starts_with(cd_conta, '3.99'),
        (trunc(number) * 1000)::DECIMAL(28, 10), number) AS vl_conta_tratado,
    st_conta_fixa,
    'layer_01_bronze.' || source_table AS _origem_tabela,
    if(source_table = 'dfp_cia_aberta_dmpl_con', coluna_df, NULL) AS coluna_df
FROM usable
