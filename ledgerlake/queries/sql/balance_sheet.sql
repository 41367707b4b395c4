SELECT * EXCLUDE (statement) FROM curated_lines WHERE statement = 'BP'
