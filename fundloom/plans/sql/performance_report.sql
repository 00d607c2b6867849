-- The statistics of every fund's weekly NAVs.
WITH levels AS (SELECT fund_id AS id, week_date, nav_acc AS level FROM weekly_points)
SELECT id AS fund_id, * EXCLUDE (id, weeks, end_date) FROM series_statistics(levels)
