-- The stored and uploaded rows that no later file replaces or deletes.
WITH offered AS (
    SELECT *, NULL AS file_id FROM fund_navs
    UNION ALL
    SELECT fund_id, nav_date, nav, nav_acc, 2, file_id FROM applied_lines
), uploads AS (
    SELECT file_id, fund_id, write_mode, list(nav_date) AS dates FROM applied_lines GROUP BY ALL
)
SELECT * EXCLUDE (file_id)
FROM offered o
WHERE NOT EXISTS (
    SELECT 1 FROM uploads u
    WHERE u.fund_id = o.fund_id AND coalesce(u.file_id > o.file_id, true) AND CASE write_mode
        WHEN 'replace_insert' THEN list_contains(dates, o.nav_date)
        WHEN 'delete_insert' THEN o.nav_date BETWEEN list_min(dates) AND list_max(dates)
        ELSE true END
)
