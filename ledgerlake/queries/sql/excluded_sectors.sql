SELECT setor_ativ, count(*) AS n
FROM registry_tests
WHERE list_position(tests, false) > 3
GROUP BY ALL
