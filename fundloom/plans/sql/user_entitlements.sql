-- The codes that each user's grants open.
WITH grants AS (SELECT unnest(viewers) AS user_id, fund_id AS portfolio_id FROM funds)
SELECT user_id, portfolio_id AS code FROM grants
UNION
SELECT user_id, tranche_id FROM grants JOIN holdings USING (portfolio_id) WHERE tranche_id != 'CASH'
UNION
SELECT user_id, fund_id
FROM grants
JOIN snapshot_rows USING (portfolio_id)
JOIN tranches USING (tranche_id)
WHERE is_latest AND tranche_id != 'CASH' AND fund_id IS NOT NULL
