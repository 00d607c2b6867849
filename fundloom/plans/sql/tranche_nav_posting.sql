-- Every fund NAV within the life of each of the fund's tranches.
WITH entries AS (SELECT tranche_id, unnest(adjustments, recursive := true) FROM tranches)
SELECT *, round(shares * unit_nav, 2) AS market_value
FROM (
    SELECT tranche_id, n.nav_date,
        if(tranche_id = t.fund_id, n.nav_acc, n.nav_acc / nullif(o.nav_acc, 0)) AS tranche_nav,
        coalesce((SELECT arg_max(e.shares, entry_date) FROM entries e
            WHERE e.tranche_id = t.tranche_id AND entry_date <= n.nav_date),
                shares_confirmed) AS shares,
        n.nav AS unit_nav
    FROM tranches t
    JOIN fund_navs n
        ON n.fund_id = t.fund_id
            AND n.nav_date BETWEEN start_date AND coalesce(end_date, n.nav_date)
    LEFT JOIN fund_navs o ON o.fund_id = t.fund_id AND o.nav_date = start_date
)
