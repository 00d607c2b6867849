-- The offered bars inside each stock's due range.
WITH bounds AS (
    SELECT sec_id, least(end_date, DATE '2024-12-31') AS high,
        greatest(DATE '2005-01-01', list_date,
            (SELECT max(trade_date) + 1 FROM security_daily d WHERE d.sec_id = m.sec_id)) AS low
    FROM stock_master_upsert m
), due AS (
    SELECT sec_id, min(trade_date) AS low, max(trade_date) AS high
    FROM bounds
    JOIN trading_days ON trade_date BETWEEN low AND high
    GROUP BY sec_id
)
SELECT sec_id, trade_date, read_number(f['close']) AS close_price,
    read_number(f['volume']) AS volume, read_number(f['turnover']) AS turnover,
    read_number(f['pe_ttm']) AS pe_ttm, read_number(f['float_cap']) AS float_cap,
    read_number(f['ev_to_ebitda']) AS ev_to_ebitda
FROM newest_bars
JOIN due ON sec_id = subject AND trade_date BETWEEN low AND high
WHERE kind = 'stock_bars'
