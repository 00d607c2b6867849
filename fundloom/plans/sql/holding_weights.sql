-- Each fund's share of a snapshot.
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY portfolio_id, rebalance_date), 0) AS weight
FROM (
    SELECT portfolio_id, rebalance_date, fund_id, sum(coalesce(amount, 0)) AS amount
    FROM snapshot_rows
    JOIN tranches USING (tranche_id)
    WHERE fund_id IS NOT NULL
    GROUP BY ALL
)
