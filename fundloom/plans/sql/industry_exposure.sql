-- Every line's part in every industry, added up.
WITH lines AS (
    SELECT fund_id, nav_date, sec_type, weight, d.industry AS own_industry, industry_weights,
        unnest((SELECT list(DISTINCT index_id) FROM index_daily WHERE index_id LIKE 'IND%')) AS code
    FROM analysis_lines l
    LEFT JOIN security_daily d ON d.sec_id = l.sec_id AND d.trade_date = nav_date
    LEFT JOIN index_daily i ON i.trade_date = nav_date AND index_id =
        CASE left(l.sec_id, 2) WHEN 'IF' THEN 'LARGE' WHEN 'IC' THEN 'MID' WHEN 'IH' THEN 'MEGA' END
)
SELECT fund_id, nav_date, code AS industry,
    coalesce(sum(weight) FILTER (sec_type = 0 AND own_industry = code), 0) AS long_weight,
    long_weight + coalesce(
        sum(weight * list_sum([w.weight FOR w IN industry_weights IF w.industry = code]))
            FILTER (sec_type = 1), 0) AS net_exposure
FROM lines
GROUP BY fund_id, nav_date, code
