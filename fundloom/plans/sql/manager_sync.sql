-- Each firm's fund counts, with new firms numbered by name.
WITH firms AS (
    SELECT manager, min(manager_id) AS known_id, max(review_status) AS known_status,
        count(*) AS funds_total,
        count(*) FILTER (maturity_date IS NULL
            OR maturity_date NOT BETWEEN DATE '1900-01-02' AND DATE '2025-01-01') AS funds_live,
        count(*) FILTER (latest > DATE '2024-12-02') AS funds_active
    FROM funds
    LEFT JOIN (SELECT fund_id, max(nav_date) AS latest FROM fund_navs GROUP BY ALL) USING (fund_id)
    WHERE NOT contains(manager, '*')
    GROUP BY manager
)
SELECT manager,
    coalesce(known_id, (SELECT coalesce(max(manager_id), 0) FROM funds)
        + row_number() OVER (PARTITION BY known_id ORDER BY manager)) AS manager_id,
    known_id IS NULL AS is_new, if(known_id IS NULL, 0, known_status) AS review_status,
    funds_total, funds_live, funds_active
FROM firms
