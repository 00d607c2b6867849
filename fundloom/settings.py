"""Business constants shared by several jobs. Each is the default value of a keyword argument."""

from datetime import date

# Default as-of business date for jobs. Loads include data up to the previous day.
RUN_DATE = date(2025, 1, 1)

# Time zone of the exchanges, used to derive the business date from a timestamp.
MARKET_ZONE = "+08:00"

# The code that identifies cash in holdings.
CASH = "CASH"

# The index that funds are compared with, and the one they are assumed to hedge with.
MARKET_INDEX = "LARGE"
HEDGE_INDEX = "MID"

# The benchmark index of each strategy that has one.
STRATEGY_BENCHMARKS = {"alpha": "LARGE", "fixed_income": "BOND"}

# Maps the product root of each stock index future to its underlying index.
FUTURES_INDICES = {"IF": "LARGE", "IC": "MID", "IH": "MEGA"}

# Code prefix that identifies industry indices.
INDUSTRY_PREFIX = "IND"

# Display labels of the ten main strategies.
STRATEGY_LABELS = {
    "long_only": "股票多头策略",
    "long_short": "股票多空策略",
    "event_driven": "事件驱动策略",
    "other_equity": "其他股票策略",
    "alpha": "阿尔法策略",
    "fixed_income": "债券策略",
    "money_market": "货币市场策略",
    "cta": "管理期货策略",
    "arbitrage": "套利策略",
    "macro": "宏观策略",
}

# Comparison operators supported in allocation request constraints.
AT_LEAST = "largerorequal"
AT_MOST = "smallerorequal"

# Stress tests derive every random stream from this seed and the keys of the rows they simulate.
SEED = 20250101
