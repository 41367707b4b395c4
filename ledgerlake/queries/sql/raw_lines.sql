-- The seven annual statement tables, stacked.
SELECT 'dfp_cia_aberta_bpa_con' AS source_table, * FROM dfp_cia_aberta_bpa_con
UNION ALL BY NAME SELECT 'dfp_cia_aberta_bpp_con' AS source_table, * FROM dfp_cia_aberta_bpp_con
UNION ALL BY NAME SELECT 'dfp_cia_aberta_dre_con' AS source_table, * FROM dfp_cia_aberta_dre_con
UNION ALL BY NAME SELECT 'dfp_cia_aberta_dra_con' AS source_table, * FROM dfp_cia_aberta_dra_con
UNION ALL BY NAME SELECT 'dfp_cia_aberta_dmpl_con' AS source_table, * FROM dfp_cia_aberta_dmpl_con
UNION ALL BY NAME
SELECT 'dfp_cia_aberta_dfc_mi_con' AS source_table, * FROM dfp_cia_aberta_dfc_mi_con
UNION ALL BY NAME SELECT 'dfp_cia_aberta_dva_con' AS source_table, * FROM dfp_cia_aberta_dva_con
