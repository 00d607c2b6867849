-- Described funds that the master lacks.
SELECT label AS fund_id, f['name'] AS fund_name,
    (SELECT subject FROM reply_rows l WHERE l.kind = 'fund_list' AND l.f['code'] = i.label
        ORDER BY file_id DESC LIMIT 1) AS strategy,
    f['manager'] AS manager, read_date(f['inception_date']) AS inception_date,
    read_date(f['maturity_date']) AS maturity_date
FROM newest_by_code i
WHERE kind = 'fund_info' AND label NOT IN (SELECT fund_id FROM funds)
