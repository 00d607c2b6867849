-- The weighted scores of each day's long lines.
SELECT fund_id, nav_date, round(sum(w), 12) AS long_weight,
    sum(w * coalesce(scores.momentum, 0)) / nullif(long_weight, 0) - 50 AS momentum,
    sum(w * coalesce(scores.reversal, 0)) / nullif(long_weight, 0) - 50 AS reversal,
    sum(w * coalesce(scores.size, 0)) / nullif(long_weight, 0) - 50 AS size
FROM (SELECT *, if(sec_type = 0, coalesce(weight, 0), 0) AS w FROM analysis_lines) l
LEFT JOIN security_daily d ON d.sec_id = l.sec_id AND trade_date = nav_date
GROUP BY fund_id, nav_date
