-- For each kind of reply, subject and date, the row of the latest file.
SELECT *, read_date(label) AS trade_date
FROM reply_rows
WHERE subject IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, subject, trade_date ORDER BY file_id DESC) = 1
