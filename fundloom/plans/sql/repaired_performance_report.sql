-- The headline statistics after loading the feed and repairing unit breaks.
WITH loaded AS (
    SELECT * FROM fund_navs UNION ALL SELECT * FROM feed_promotion
), repaired AS (
    SELECT * FROM repaired_navs(loaded)
), levels AS (
    SELECT fund_id AS id, date_trunc('week', nav_date)::DATE + 4 AS week_date,
        arg_max(nav_acc, nav_date) AS level
    FROM repaired
    WHERE nav_acc > 0
    GROUP BY ALL
)
SELECT id AS fund_id, (SELECT count(*) FROM feed_promotion p WHERE p.fund_id = id) AS navs_added,
    (SELECT max(r.breaks) FROM repaired r WHERE r.fund_id = id)::BIGINT AS breaks,
    weeks, end_date, period_return, cagr, ann_vol, max_drawdown, sharpe
FROM series_statistics(levels)
