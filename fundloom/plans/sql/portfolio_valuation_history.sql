-- Each day's valuation computed from the day before.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT d.*, coalesce(market_value, 0) AS worth,
        [a FOR a IN adjustments IF a.entry_date = d.nav_date][1] AS entry,
        (d.nav_date - start_date + 1) / coalesce(nullif(day_count, 0), 365) AS age
    FROM (
        SELECT tranche_id AS portfolio_id, * EXCLUDE (terms),
            unnest(generate_series(start_date, DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS nav_date
        FROM tranches
        WHERE tranche_id IN (SELECT portfolio_id FROM holdings)
    ) d
    LEFT JOIN portfolio_market_value USING (portfolio_id, nav_date)
), history AS (
    SELECT portfolio_id, nav_date - 1 AS nav_date, coalesce(shares_confirmed, 0) AS shares,
        coalesce(invest_amount, 0) AS cash, NULL::DOUBLE[] AS fees, cash AS net_assets
    FROM inputs
    WHERE nav_date = start_date
    UNION ALL
    SELECT i.portfolio_id, i.nav_date, coalesce(entry.shares, h.shares),
        coalesce(entry.cash, h.cash) AS cash_now,
        [
            coalesce(manage_fee_rate, 0) * if(manage_fee_mode != 0, net_assets, h.shares) * age,
            coalesce(custodian_fee_rate, 0) * if(custodian_fee_mode != 0, net_assets, h.shares)
                * age,
            coalesce(admin_fee_rate, 0) * if(admin_fee_mode != 0, net_assets, h.shares) * age,
            coalesce(storage_fee_rate, 0) * if(storage_fee_mode != 0, net_assets, h.shares) * age,
            coalesce(entry.other_fee, 0)
        ] AS fees_now,
        worth + cash_now - list_sum(fees_now)
    FROM history h
    JOIN inputs i ON i.portfolio_id = h.portfolio_id AND i.nav_date = h.nav_date + 1
)
SELECT portfolio_id, nav_date, shares, worth AS market_value, cash, fees[1] AS manage_fee,
    fees[2] AS custodian_fee, fees[3] AS admin_fee, fees[4] AS storage_fee, fees[5] AS other_fee,
    worth + cash AS gross_assets, net_assets, if(shares = 0, 0, net_assets / shares) AS nav
FROM history
JOIN inputs USING (portfolio_id, nav_date)
