-- The sum of the weights and shares in force on each of a portfolio's dates.
WITH reported AS (
    SELECT DISTINCT portfolio_id, mix_date, strategy
    FROM (SELECT DISTINCT portfolio_id, fund_id FROM holding_weights)
    JOIN strategy_mix USING (fund_id)
), dates AS (
    SELECT *, (SELECT max(w.rebalance_date) FROM holding_weights w
        WHERE w.portfolio_id = d.portfolio_id AND w.rebalance_date <= d.mix_date) AS rebalance_date
    FROM (
        SELECT portfolio_id, mix_date FROM reported
        UNION SELECT portfolio_id, rebalance_date FROM holding_weights
    ) d
), shares AS (
    SELECT fund_id, mix_date, strategy, coalesce(pct, if(total != 0, 0, NULL)) AS portion
    FROM (SELECT fund_id, mix_date, sum(pct) AS total FROM strategy_mix GROUP BY ALL)
    JOIN (SELECT DISTINCT fund_id, strategy FROM strategy_mix) USING (fund_id)
    LEFT JOIN strategy_mix USING (fund_id, mix_date, strategy)
    WHERE portion IS NOT NULL
), cells AS (
    SELECT *
    FROM dates
    JOIN (SELECT DISTINCT portfolio_id, strategy FROM reported) USING (portfolio_id)
    LEFT JOIN holding_weights USING (portfolio_id, rebalance_date)
), sums AS (
    SELECT portfolio_id, c.mix_date, c.strategy, coalesce(sum(weight * portion), 0) AS pct
    FROM cells c
    ASOF LEFT JOIN shares s
        ON s.fund_id = c.fund_id AND s.strategy = c.strategy AND c.mix_date >= s.mix_date
    GROUP BY ALL
)
SELECT * FROM sums QUALIFY sum(pct) OVER (PARTITION BY portfolio_id, mix_date) != 0
