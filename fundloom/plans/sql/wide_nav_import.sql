-- The last number for each fund and date that no later file deletes.
WITH grid AS (
    SELECT file_id, write_mode, line_no, read_date(cells[1]) AS nav_date, unnest(cells) AS cell,
        generate_subscripts(cells, 1) AS column_no
    FROM csv_lines
    WHERE kind = 'wide' AND write_mode IN ('delete_insert', 'replace_insert')
), headers AS (
    SELECT file_id, write_mode, column_no, trim(cell, ' ') AS fund_id
    FROM grid
    WHERE line_no = 1 AND column_no > 1 AND fund_id != ''
)
SELECT fund_id, nav_date, read_number(cell) AS nav, nav AS nav_acc
FROM grid
JOIN headers h USING (file_id, column_no)
WHERE line_no > 1 AND nav_date IS NOT NULL AND nav IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM headers later
    WHERE later.fund_id = h.fund_id AND later.file_id > h.file_id
        AND later.write_mode = 'delete_insert'
)
QUALIFY row_number() OVER (
    PARTITION BY fund_id, nav_date ORDER BY file_id DESC, line_no DESC, column_no DESC
) = 1
