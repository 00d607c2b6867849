-- Runs of snapshots that hold a tranche, told apart by the first snapshot that doesn't.
WITH presence AS (
    SELECT portfolio_id, tranche_id, rebalance_date, held IS NOT NULL AS held
    FROM (SELECT DISTINCT portfolio_id, tranche_id FROM snapshot_rows)
    JOIN (SELECT DISTINCT portfolio_id, rebalance_date FROM snapshot_rows) USING (portfolio_id)
    LEFT JOIN (
        SELECT DISTINCT portfolio_id, tranche_id, rebalance_date, true AS held
        FROM snapshot_rows
        WHERE amount IS NOT NULL
    ) USING (portfolio_id, tranche_id, rebalance_date)
)
SELECT portfolio_id, tranche_id, min(rebalance_date) AS start_date,
    coalesce(sold, DATE '9999-12-31') AS end_date
FROM (
    SELECT *, min(rebalance_date) FILTER (NOT held)
        OVER (PARTITION BY portfolio_id, tranche_id ORDER BY rebalance_date DESC) AS sold
    FROM presence
)
WHERE held
GROUP BY portfolio_id, tranche_id, sold
