-- The names of every code.
WITH codes AS (
    SELECT fund_id AS code FROM funds
    UNION SELECT tranche_id FROM tranches
    UNION SELECT tranche_id FROM holdings WHERE tranche_id IS NOT NULL
)
SELECT code,
    CASE code WHEN f.fund_id THEN 'fund' WHEN tranche_id THEN 'tranche' ELSE 'unknown'
        END AS code_type,
    if(code_type = 'fund', f.fund_name, tranche_name) AS staff_name,
    if(code_type = 'fund', coalesce(f.alias_name, f.fund_name), parent.alias_name) AS guest_name
FROM codes
LEFT JOIN funds f ON f.fund_id = code
LEFT JOIN tranches t ON tranche_id = code
LEFT JOIN funds parent ON parent.fund_id = t.fund_id
