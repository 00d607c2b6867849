-- The statement lines that an import applies.
SELECT v.*, coalesce(write_mode, 'delete_insert') AS write_mode
FROM statement_line_validation v
JOIN landed_files USING (file_id)
WHERE verdict = 'ok' AND fund_id IS NOT NULL
    AND coalesce(write_mode IN ('replace_insert', 'delete_insert', 'remove_insert'), true)
