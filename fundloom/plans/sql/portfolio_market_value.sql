-- The latest values of the tranches in the snapshot in force, day by day.
WITH daily AS (
    SELECT portfolio_id, nav_date, max(rebalance_date) AS rebalance_date
    FROM (
        SELECT *,
            unnest(generate_series(rebalance_date, DATE '2024-12-31', INTERVAL 1 DAY))::DATE
                AS nav_date
        FROM (SELECT DISTINCT portfolio_id, rebalance_date FROM snapshot_rows)
    )
    GROUP BY ALL
), held AS (
    SELECT * FROM daily
    LEFT JOIN (
        SELECT DISTINCT portfolio_id, rebalance_date, tranche_id
        FROM snapshot_rows
        WHERE tranche_id != 'CASH'
    ) USING (portfolio_id, rebalance_date)
)
SELECT portfolio_id, h.nav_date, rebalance_date AS snapshot_date,
    count(h.tranche_id) AS tranches_held,
    coalesce(sum(market_value), 0) AS market_value
FROM held h
ASOF LEFT JOIN tranche_nav_posting p ON p.tranche_id = h.tranche_id AND h.nav_date >= p.nav_date
GROUP BY ALL
