-- The verdict on every statement line.
WITH parsed AS (
    SELECT file_id, line_no, subject AS fund_id, read_date(cells[1]) AS nav_date,
        read_number(cells[2]) AS nav, coalesce(read_number(cells[3]), nav) AS nav_acc
    FROM csv_lines
    WHERE kind = 'statement' AND line_no > 1 AND trim(line, ' ') != ''
)
SELECT *, CASE
    WHEN nav_date IS NULL THEN 'bad_date'
    WHEN nav IS NULL THEN 'no_nav'
    WHEN EXISTS (SELECT 1 FROM parsed b WHERE b.file_id = a.file_id AND b.nav_date = a.nav_date
        AND b.line_no > a.line_no AND b.nav IS NOT NULL) THEN 'superseded'
    ELSE 'ok' END AS verdict
FROM parsed a
