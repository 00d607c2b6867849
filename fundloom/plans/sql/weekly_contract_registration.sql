-- Described contracts that the master lacks.
SELECT label AS sec_id, f['name'] AS sec_name, read_date(f['list_date']) AS list_date,
    read_date(f['end_date']) AS end_date, regexp_split_to_array(label, '[0-9]')[1] AS product_root,
    TRY_CAST(regexp_extract(f['tick'], '^ *(\d+\.?\d*|\.\d+)', 1) AS DOUBLE) AS tick_size,
    CASE product_root WHEN 'IF' THEN 'LARGE' WHEN 'IC' THEN 'MID' WHEN 'IH' THEN 'MEGA'
        END AS index_id
FROM newest_by_code
WHERE kind = 'contract_info' AND label NOT IN (SELECT sec_id FROM securities)
