-- A full split at inception for classified funds that have none.
SELECT fund_id, inception_date AS mix_date, strategy, 100::DOUBLE AS pct, 4 AS fund_rank
FROM funds
WHERE strategy IS NOT NULL AND inception_date > DATE '1900-01-01'
    AND fund_id NOT IN (SELECT fund_id FROM strategy_mix)
