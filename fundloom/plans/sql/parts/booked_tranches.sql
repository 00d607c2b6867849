-- The tranches after each portfolio's requested balances have been entered, the latest winning.
WITH offers AS (
    SELECT tranche_id, unnest(adjustments, recursive := true), 0 AS turn FROM tranches
    UNION ALL
    SELECT tranche_id, nav_date, shares, cash, other_fee,
        row_number() OVER (ORDER BY requested_at NULLS FIRST, request_id)
    FROM valuation_requests
    JOIN tranches ON tranche_id = portfolio_id AND nav_date >= start_date
    WHERE portfolio_id IN (SELECT portfolio_id FROM holdings)
        AND nav_date < DATE '2025-01-01' AND coalesce(shares, cash, other_fee) IS NOT NULL
), entries AS (
    SELECT tranche_id, {'entry_date': entry_date, 'shares': arg_max(shares, turn),
        'cash': arg_max(cash, turn), 'other_fee': arg_max(other_fee, turn)} AS entry
    FROM offers
    GROUP BY tranche_id, entry_date
)
SELECT t.* REPLACE (booked AS adjustments)
FROM tranches t
LEFT JOIN (SELECT tranche_id, list(entry) AS booked FROM entries GROUP BY ALL) USING (tranche_id)
