-- Funds per firm and strategy.
SELECT manager, strategy, CASE strategy
    WHEN 'long_only' THEN '股票多头策略' WHEN 'long_short' THEN '股票多空策略'
    WHEN 'event_driven' THEN '事件驱动策略' WHEN 'other_equity' THEN '其他股票策略'
    WHEN 'alpha' THEN '阿尔法策略' WHEN 'fixed_income' THEN '债券策略'
    WHEN 'money_market' THEN '货币市场策略' WHEN 'cta' THEN '管理期货策略'
    WHEN 'arbitrage' THEN '套利策略' WHEN 'macro' THEN '宏观策略'
    ELSE coalesce(strategy, '') END AS strategy_label, count(*) AS fund_count
FROM funds
WHERE manager IS NOT NULL
GROUP BY manager, strategy
