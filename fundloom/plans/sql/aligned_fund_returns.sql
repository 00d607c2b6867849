-- The last year's aligned returns, with normal probabilities by Marsaglia's (2004) series.
WITH recent AS (
    SELECT fund_id, date_trunc('week', nav_date)::DATE + 4 AS week_date,
        arg_max(nav_acc, nav_date) AS nav_acc
    FROM nav_points
    WHERE nav_date BETWEEN DATE '2024-01-02' AND DATE '2025-01-01'
    GROUP BY ALL
), eligible AS (
    SELECT portfolio_id AS id, fund_id, week_date, nav_acc
    FROM current_members
    JOIN recent USING (fund_id)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, fund_id) >= 2
), fitted AS (
    SELECT id AS portfolio_id, fund_id, week_date, coalesce(r, 0) AS week_return,
        avg(week_return) OVER w AS mean_return, stddev_pop(week_return) OVER w AS sd_return
    FROM common_weeks(eligible)
    WINDOW w AS (PARTITION BY id, fund_id)
    QUALIFY count(*) OVER w >= 2
)
SELECT * EXCLUDE (z), least(0.999999, greatest(0.000001, 0.5 + exp(-z * z / 2) * list_sum(
    [(z / sqrt(2)) ** (2 * n + 1) / gamma(n + 1.5) FOR n IN range(70)]) / 2)) AS uniform
FROM (
    SELECT *, if(sd_return = 0, 0,
        least(5, greatest(-5, (week_return - mean_return) / sd_return))) AS z
    FROM fitted
)
