-- The stored and announced trading days with their week attributes.
WITH calendar AS (
    SELECT trade_date, false AS is_new FROM trading_days
    UNION
    SELECT read_date(f['date']) AS announced, true
    FROM reply_rows
    WHERE kind = 'calendar' AND announced <= DATE '2025-11-07'
        AND announced >= (SELECT coalesce(max(trade_date) + 1, DATE '1990-01-01') FROM trading_days)
)
SELECT *, strftime(trade_date, '%w')::INTEGER AS day_of_week,
    strftime(trade_date, '%U')::INTEGER AS week_of_year,
    date_trunc('week', trade_date)::DATE + 4 AS week_friday,
    strftime(trade_date, '%G-%V') AS week_label
FROM calendar
