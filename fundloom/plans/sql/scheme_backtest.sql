-- The statistics of each scheme's amount-weighted panel.
WITH levels AS (
    SELECT scheme_id AS id, week_date,
        list_sum(list(amount * rebased_value ORDER BY fund_id)) AS level
    FROM scheme_rebased_panel
    JOIN (SELECT scheme_id, unnest(members, recursive := true) FROM schemes)
        USING (scheme_id, fund_id)
    WHERE amount > 0
    GROUP BY ALL
)
SELECT id AS scheme_id, * EXCLUDE (id, start_date, end_date, sharpe) FROM series_statistics(levels)
