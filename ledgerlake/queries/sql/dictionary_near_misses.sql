WITH texts AS (
    SELECT ds_conta_reportada AS text FROM labelled_lines
    UNION SELECT reported FROM label_dictionary
), folds AS (
    SELECT text,
        trim(regexp_replace(lower(strip_accents(text)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded
    FROM texts
), entries AS (
    SELECT statement, canonical, folded FROM label_dictionary JOIN folds ON text = reported
)
SELECT statement, ds_conta_reportada, canonical AS suggested, count(*) AS line_count,
    count(DISTINCT cnpj_cia) AS companies
FROM labelled_lines l
JOIN folds ON text = ds_conta_reportada
JOIN entries USING (statement, folded)
WHERE NOT EXISTS (
    SELECT 1 FROM label_dictionary d
    WHERE d.statement = l.statement AND l.ds_conta_reportada IN (d.reported, d.canonical))
GROUP BY ALL
