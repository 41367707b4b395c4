SELECT cnpj_cia, dt_refer, versao, cd_conta, ds_conta_reportada, ds_conta, flag_normalizacao
FROM labelled_lines
WHERE statement = 'BP'
