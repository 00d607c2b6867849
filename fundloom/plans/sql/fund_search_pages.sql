-- The funds that mention growth, numbered and paged.
SELECT fund_id, fund_name, inception_date,
    row_number() OVER (ORDER BY inception_date DESC NULLS LAST, fund_id) AS row_no,
    (row_no + 9) // 10 AS page_no, (SELECT count(*) FROM funds) AS total_count,
    count(*) OVER () AS match_count
FROM funds
WHERE regexp_matches(
    concat_ws('|', fund_id, fund_name, alias_name, manager), '[Gg][Rr][Oo][Ww][Tt][Hh]')
