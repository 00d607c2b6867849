-- All aligned returns of the members with a long history and a loss.
WITH eligible AS (
    SELECT portfolio_id AS id, fund_id, week_date, nav_acc
    FROM current_members
    JOIN weekly_points USING (fund_id)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, fund_id) > 10
)
SELECT id AS portfolio_id, fund_id, week_date, r AS week_return
FROM common_weeks(eligible)
WHERE r IS NOT NULL
QUALIFY bool_or(r < 0) OVER (PARTITION BY id, fund_id)
