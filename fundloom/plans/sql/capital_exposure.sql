-- Daily sums of the long and short lines.
SELECT fund_id, nav_date, coalesce(sum(market_value) FILTER (sec_type = 0), 0) AS long_value,
    coalesce(sum(market_value) FILTER (sec_type = 1), 0) AS short_value,
    coalesce(sum(weight) FILTER (sec_type = 0), 0) AS long_weight,
    coalesce(sum(weight) FILTER (sec_type = 1), 0) AS short_weight,
    long_weight + short_weight AS net_weight
FROM analysis_lines
GROUP BY fund_id, nav_date
