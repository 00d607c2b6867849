-- Sector members on the last trading day of each week.
SELECT DISTINCT subject AS sector, business_date AS trade_date, f['code'] AS sec_id
FROM reply_rows
WHERE kind = 'sector_list' AND sector IS NOT NULL AND sec_id IS NOT NULL
    AND business_date <= DATE '2025-01-01' AND business_date IN (SELECT * FROM week_ends)
