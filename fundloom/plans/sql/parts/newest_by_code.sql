-- For each kind of reply and label, the row of the latest file.
SELECT * FROM reply_rows
QUALIFY row_number() OVER (PARTITION BY kind, label ORDER BY file_id DESC) = 1
