-- Each tranche's latest positive NAV per week.
SELECT tranche_id, date_trunc('week', nav_date)::DATE + 4 AS week_date,
    max(nav_date) AS own_date, arg_max(tranche_nav, nav_date) AS tranche_nav
FROM tranche_nav_posting
WHERE tranche_nav > 0
GROUP BY ALL
