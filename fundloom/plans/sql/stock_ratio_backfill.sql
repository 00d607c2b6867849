-- Every stock bar's ratio after patching the leading empty range.
WITH bars AS (
    SELECT *, greatest(min(trade_date) OVER w, DATE '1998-12-31') AS low,
        coalesce(min(trade_date) FILTER (ev_to_ebitda IS NOT NULL) OVER w,
            max(trade_date) OVER w) AS high
    FROM security_daily
    WHERE kind = 'stock'
    WINDOW w AS (PARTITION BY sec_id)
), patches AS (
    SELECT subject, read_date(label) AS patch_date,
        arg_max(read_number(f['ev_to_ebitda']), file_id) AS patch
    FROM reply_rows
    WHERE kind = 'stock_ratios'
    GROUP BY ALL
)
SELECT sec_id, trade_date, coalesce(patch, ev_to_ebitda) AS ev_to_ebitda,
    patch IS NOT NULL AS patched
FROM bars
LEFT JOIN patches
    ON subject = sec_id AND patch_date = trade_date AND low < high
        AND patch_date BETWEEN low AND high
