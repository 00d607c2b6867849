-- The funds behind each portfolio's latest snapshot.
SELECT DISTINCT portfolio_id, fund_id
FROM snapshot_rows
JOIN tranches USING (tranche_id)
WHERE is_latest AND fund_id IS NOT NULL
