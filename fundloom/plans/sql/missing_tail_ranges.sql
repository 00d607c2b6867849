-- The dates that every instrument still lacks.
WITH master AS (
    SELECT kind, sec_id, if(list_date > DATE '1900-01-01', list_date, NULL) AS listed,
        least(if(end_date > DATE '1900-01-01', end_date, NULL), DATE '2024-12-31') AS high,
        (SELECT max(trade_date) + 1 FROM security_daily d WHERE d.sec_id = s.sec_id) AS resume
    FROM securities s
), bounds AS (
    SELECT kind, sec_id AS code, greatest(DATE '2005-01-01', listed, resume) AS low, high
    FROM master WHERE kind = 'stock'
    UNION ALL
    SELECT kind, sec_id, coalesce(resume, listed), high FROM master WHERE kind = 'future'
    UNION ALL
    SELECT 'index', index_id, max(trade_date) + 1, DATE '2024-12-31'
    FROM index_daily GROUP BY index_id
    UNION ALL
    SELECT 'fund', fund_id,
        coalesce((SELECT max(trade_date) + 1 FROM nav_feed n WHERE n.fund_id = f.fund_id),
            if(inception_date > DATE '1900-01-01', inception_date, NULL)), DATE '2024-12-31'
    FROM funds f
)
SELECT kind, code, min(trade_date) AS date_from, max(trade_date) AS date_to
FROM bounds
JOIN trading_days ON trade_date BETWEEN low AND high
WHERE kind IN ('stock', 'index')
GROUP BY ALL
UNION ALL
SELECT * FROM bounds WHERE kind IN ('future', 'fund') AND low <= high
