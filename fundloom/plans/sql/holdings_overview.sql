-- Current tranches with their latest posting.
SELECT portfolio_id, tranche_id, rebalance_date, fund_id, tranche_name, start_date,
    sum(amount) AS amount, nav_date AS latest_nav_date, tranche_nav AS latest_nav
FROM snapshot_rows
JOIN tranches USING (tranche_id)
LEFT JOIN (
    SELECT * FROM tranche_nav_posting QUALIFY nav_date = max(nav_date)
        OVER (PARTITION BY tranche_id)
) USING (tranche_id)
WHERE is_latest AND tranche_id != 'CASH'
GROUP BY ALL
