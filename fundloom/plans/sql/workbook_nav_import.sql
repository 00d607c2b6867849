-- The last valid sheet row for each fund and date.
WITH sheets AS (
    SELECT file_id, unnest(map_entries(doc::MAP(VARCHAR, VARCHAR[][]))) AS sheet
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM landed_files)
    WHERE kind = 'workbook' AND json_type(doc) = 'OBJECT'
        AND list_has_all(['ARRAY'], json_type(doc, '$.*'))
        AND list_has_all(['ARRAY'], json_type(doc, '$.*[*]'))
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.*[*][*]'))
), sheet_rows AS (
    SELECT file_id, sheet.key AS tranche_id, unnest(sheet.value) AS cells,
        generate_subscripts(sheet.value, 1) AS row_no
    FROM sheets
), winners AS (
    SELECT fund_id, read_date(cells[1]) AS nav_date, read_number(cells[2]) AS nav,
        coalesce(read_number(cells[3]), nav) AS nav_acc
    FROM sheet_rows
    JOIN tranches USING (tranche_id)
    WHERE row_no > 2 AND fund_id IS NOT NULL AND nav_date IS NOT NULL AND nav IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fund_id, nav_date ORDER BY file_id DESC, tranche_id DESC, row_no DESC
    ) = 1
)
SELECT w.*, 2 AS source_mark, n.fund_id IS NOT NULL AS replaced
FROM winners w
LEFT JOIN fund_navs n ON n.fund_id = w.fund_id AND n.nav_date = w.nav_date
