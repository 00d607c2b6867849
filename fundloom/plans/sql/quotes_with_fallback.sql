-- A quote for every held stock from the first source that has one.
SELECT sec_id,
    CASE kind WHEN 'quotes' THEN 'primary' WHEN 'fallback_quotes' THEN 'fallback' ELSE 'none' END
        AS quote_source,
    read_number(f['pre_close']) AS pre_close, read_number(f['price']) AS price,
    read_number(f['volume']) AS volume, read_number(f['amount']) AS amount
FROM (SELECT DISTINCT sec_id FROM positions WHERE sec_type = 0)
LEFT JOIN newest_by_code ON label = sec_id AND kind IN ('quotes', 'fallback_quotes')
QUALIFY row_number() OVER (PARTITION BY sec_id ORDER BY kind = 'quotes' DESC) = 1
