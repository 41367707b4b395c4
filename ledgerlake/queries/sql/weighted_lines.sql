-- Curated lines, each with the number of lines in its statement.
SELECT *, count(*) OVER (PARTITION BY statement) AS all_lines FROM curated_lines
