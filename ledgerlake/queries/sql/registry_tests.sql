-- Every registry row with the outcomes of the eight selection tests, in funnel order.
SELECT *,
    [sit IS NOT DISTINCT FROM 'ATIVO',
     tp_merc IS NOT DISTINCT FROM 'BOLSA',
     sit_emissor IS NOT DISTINCT FROM 'FASE OPERACIONAL']
    || [contains(setor_ativ, phrase) IS NOT TRUE
        FOR phrase IN ['Emp. Adm. Part', 'Banc', 'Segurad', 'Financeira', 'Securitiz']] AS tests
FROM cad_cia_aberta
