-- The distinct dividends of stocks that were listed on the report date.
SELECT DISTINCT sec_id, read_number(f['cash_before_tax']) AS cash_before_tax,
    read_number(f['cash_after_tax']) AS cash_after_tax,
    read_number(f['stock_ratio']) AS stock_ratio,
    read_date(f['disclosure_date']) AS disclosure_date,
    read_date(f['proposal_date']) AS proposal_date,
    read_date(f['meeting_date']) AS meeting_date,
    read_date(f['implementation_date']) AS implementation_date,
    read_date(f['record_date']) AS record_date, read_date(f['ex_date']) AS ex_date,
    read_date(f['pay_date']) AS pay_date, read_date(f['listing_date']) AS listing_date
FROM reply_rows r
JOIN securities s ON sec_id = label AND s.kind = 'stock'
WHERE r.kind = 'dividends' AND list_date < business_date
    AND (end_date IS NULL OR end_date <= DATE '1900-01-01' OR end_date > business_date)
    AND coalesce(ex_date, pay_date, implementation_date, record_date) IS NOT NULL
