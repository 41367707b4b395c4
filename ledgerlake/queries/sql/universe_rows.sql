SELECT * EXCLUDE (tests), regexp_matches(setor_ativ, '(?s)Adm\..*Imóv') IS TRUE AS real_estate
FROM registry_tests
WHERE NOT list_contains(tests, false)
