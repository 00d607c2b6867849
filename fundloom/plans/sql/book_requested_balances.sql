-- The whole valuation history worked out afresh from the booked terms, beside the former one.
SELECT portfolio_id, nav_date, v.shares, v.cash, v.other_fee, v.market_value, v.net_assets, v.nav,
    was.nav AS stored_nav
FROM (
    WITH tranches AS (FROM booked_tranches),
        tranche_nav_posting AS tranche_nav_posting(),
        portfolio_market_value AS portfolio_market_value()
    FROM portfolio_valuation_history()
) v
JOIN portfolio_valuation_history was USING (portfolio_id, nav_date)
