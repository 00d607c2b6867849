-- Each scheme's funds on shared weeks, rebased.
WITH counting AS (
    SELECT m.*, opening
    FROM (SELECT scheme_id, start_date, end_date, unnest(members).fund_id AS fund_id FROM schemes) m
    JOIN (
        SELECT fund_id, arg_min(nav_acc, week_date) AS opening FROM weekly_points GROUP BY ALL
    ) USING (fund_id)
), grid AS (
    SELECT DISTINCT scheme_id, week_date
    FROM counting
    JOIN weekly_points USING (fund_id)
    WHERE week_date BETWEEN coalesce(start_date, week_date) AND coalesce(end_date, week_date)
), filled AS (
    SELECT scheme_id, s.fund_id, s.week_date, coalesce(nav_acc, opening) AS level
    FROM (SELECT * FROM counting JOIN grid USING (scheme_id)) s
    ASOF LEFT JOIN weekly_points p ON p.fund_id = s.fund_id AND s.week_date >= p.week_date
)
SELECT scheme_id, fund_id, week_date,
    level / first(level) OVER (PARTITION BY scheme_id, fund_id ORDER BY week_date) AS rebased_value
FROM filled
