-- The offered bars after each index's last stored day.
SELECT subject AS index_id, trade_date, read_number(f['close']) AS close_price,
    read_number(f['turnover']) AS turnover, stored_until IS NULL AS first_import
FROM newest_bars
LEFT JOIN (
    SELECT index_id AS subject, max(trade_date) AS stored_until FROM index_daily GROUP BY ALL
) USING (subject)
WHERE kind = 'index_bars' AND trade_date <= DATE '2024-12-31'
    AND coalesce(trade_date > stored_until, true)
