-- The holdings that belong to a snapshot, and whether that is their portfolio's latest.
SELECT *, rebalance_date = max(rebalance_date) OVER (PARTITION BY portfolio_id) AS is_latest
FROM holdings
WHERE portfolio_id IS NOT NULL AND rebalance_date IS NOT NULL
