-- The stock master with the details of every listed code.
WITH stocks AS (
    SELECT * FROM securities WHERE kind = 'stock'
), refreshed AS (
    SELECT label AS sec_id, f['name'] AS sec_name, read_date(f['list_date']) AS list_date,
        read_date(f['end_date']) AS end_date
    FROM newest_by_code
    WHERE kind = 'stock_info'
        AND label IN (SELECT f['code'] FROM reply_rows WHERE kind = 'stock_list')
)
SELECT *, if(sec_id IN (SELECT sec_id FROM stocks), 'replaced', 'inserted') AS outcome
FROM refreshed
UNION ALL
SELECT sec_id, sec_name, if(list_date > DATE '1900-01-01', list_date, NULL),
    if(end_date > DATE '1900-01-01', end_date, NULL), 'kept'
FROM stocks
ANTI JOIN refreshed USING (sec_id)
