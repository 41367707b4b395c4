WITH comparatives AS (
    SELECT _origem_tabela, cnpj_cia, dt_refer, dt_fim_exerc, cd_conta,
        sum(vl_conta_tratado) AS comparative
    FROM total_column_lines
    SEMI JOIN latest_lines USING (_origem_tabela, cnpj_cia, dt_refer, versao)
    WHERE ordem_exerc = 'PENÚLTIMO'
    GROUP BY ALL
), originals AS (
    SELECT _origem_tabela, cnpj_cia, dt_refer AS dt_fim_exerc, cd_conta,
        sum(vl_conta_tratado) AS original
    FROM latest_version
    GROUP BY ALL
)
SELECT _origem_tabela, cnpj_cia, dt_refer, dt_fim_exerc, cd_conta, original, comparative,
    comparative - original AS difference
FROM comparatives JOIN originals USING (_origem_tabela, cnpj_cia, dt_fim_exerc, cd_conta)
WHERE abs(comparative - original) > 1
