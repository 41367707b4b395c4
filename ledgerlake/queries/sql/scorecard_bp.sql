SELECT * EXCLUDE (statement) FROM all_checks WHERE statement = 'BP'
