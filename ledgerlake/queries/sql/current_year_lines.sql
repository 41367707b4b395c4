SELECT * FROM total_column_lines WHERE ordem_exerc = 'ÚLTIMO'
