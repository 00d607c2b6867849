-- The return and risk statistics of the weekly series (id, week_date, level) in the argument.
WITH steps AS (
    SELECT *, level / first(level) OVER w AS v, coalesce(level / lag(level) OVER w - 1, 0) AS r,
        max(level) OVER w AS peak, row_number() OVER w AS n, count(*) OVER (PARTITION BY id) AS size
    FROM argument
    WINDOW w AS (PARTITION BY id ORDER BY week_date)
), marks AS (
    SELECT id, n - lag(n) OVER (PARTITION BY id ORDER BY n) - 1 AS gap
    FROM steps
    WHERE level = peak OR n = size
), month_ends AS (
    SELECT * FROM steps
    QUALIFY n IN (1, max(n) OVER (PARTITION BY id, date_trunc('month', week_date)))
), monthly AS (
    SELECT id, coalesce(level / lag(level) OVER (PARTITION BY id ORDER BY n) - 1, 0) AS r
    FROM month_ends
), totals AS (
    SELECT id, count(*) AS weeks, min(week_date) AS start_date, max(week_date) AS end_date,
        arg_max(v, n) AS final_value, min(v) AS min_value, final_value - 1 AS period_return,
        nullif(final_value ** (365 / nullif(end_date - start_date, 0)), 'inf') - 1 AS cagr,
        sqrt(50) * stddev_samp(r) AS ann_vol,
        sqrt(50) * stddev_samp(r) FILTER (r < 0) AS downside_vol,
        min(level / peak - 1) AS max_drawdown, count(*) FILTER (level = peak) AS peaks,
        avg(r) FILTER (r > 0) / -avg(r) FILTER (r < 0) AS profit_loss_ratio,
        count(*) FILTER (r >= 0) / count(*) AS win_ratio,
        max(r) AS best_period, min(r) AS worst_period
    FROM steps
    GROUP BY id
)
SELECT id, weeks, start_date, end_date, period_return, cagr, ann_vol, downside_vol, final_value,
    min_value, max_drawdown,
    if(peaks = 1, weeks, (SELECT max(gap) FROM marks m WHERE m.id = t.id)) AS longest_underwater,
    (cagr - 0.02) / nullif(ann_vol, 0) AS sharpe,
    (cagr - 0.02) / nullif(downside_vol, 0) AS sortino,
    cagr / nullif(-max_drawdown, 0) AS calmar, profit_loss_ratio, win_ratio, best_period,
    worst_period, (SELECT max(r) FROM monthly m WHERE m.id = t.id) AS best_month,
    (SELECT min(r) FROM monthly m WHERE m.id = t.id) AS worst_month
FROM totals t
