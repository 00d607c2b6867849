-- Snapshot amounts by tranche and by fund.
SELECT portfolio_id, rebalance_date, 'tranche' AS level, coalesce(tranche_id, portfolio_id) AS code,
    sum(coalesce(amount, 0)) AS amount
FROM snapshot_rows
GROUP BY ALL
UNION ALL
SELECT portfolio_id, rebalance_date, 'fund',
    if(tranche_id = 'CASH', 'CASH', coalesce(fund_id, portfolio_id)), sum(coalesce(amount, 0))
FROM snapshot_rows
LEFT JOIN tranches USING (tranche_id)
GROUP BY ALL
