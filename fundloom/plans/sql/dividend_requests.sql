-- The stocks listed at the end of each of the last ten years.
SELECT report_date, sec_id
FROM securities
JOIN (SELECT make_date(unnest(range(2015, 2025)), 12, 31) AS report_date) ON list_date < report_date
WHERE kind = 'stock'
    AND (end_date IS NULL OR end_date <= DATE '1900-01-01' OR end_date > report_date)
