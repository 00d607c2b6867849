-- The split of every code as one list per date.
SELECT code, mix_date, fund_id, list({strategy: strategy, pct: pct} ORDER BY strategy) AS mix
FROM (
    SELECT fund_id AS code, fund_id FROM funds
    UNION ALL
    SELECT tranche_id, fund_id FROM tranches WHERE tranche_id NOT IN (SELECT fund_id FROM funds)
)
JOIN strategy_mix USING (fund_id)
GROUP BY ALL
