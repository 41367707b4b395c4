SELECT cnpj_cia, dt_refer, versao, cd_conta, reported, leaf_sum, vl_conta_tratado, flag_reconstrucao
FROM repaired_lines
WHERE statement = 'BP'
