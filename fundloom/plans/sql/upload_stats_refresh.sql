-- The stored statistics of the imported funds.
SELECT * FROM stored_statistics(nav_statement_import)
WHERE fund_id IN (SELECT fund_id FROM applied_lines)
