"""Exposure analysis and return attribution from fund position statements.

A single pass reduces position lines to a few rows per fund and day using partial aggregation, so a
fund with a very large book is spread across all tasks. Only the median in ``compute_book_values``
rescans the raw positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import alias_columns
from fundloom.functions.numeric import (
    array_sum,
    correlation,
    zero_if_null,
    deterministic_sum,
)
from fundloom.functions.text import translate
from fundloom.kernels.regression import ordinary_least_squares
from fundloom.operators.series import NAV_SERIES, SeriesSpec, filter_by_dates, points
from fundloom.operators.skew import compute_exact_quantiles
from fundloom.operators.tasks import map_row_batches
from fundloom.settings import FUTURES_INDICES, INDUSTRY_PREFIX, MARKET_INDEX

FUND_DAY_KEY = ["fund_id", "nav_date"]

# The values of sec_type: long stock, and index futures sold as a hedge.
LONG, HEDGE = 0, 1

STYLES = ("momentum", "reversal", "size")
NEUTRAL_SCORE = 50

# Position weights below this threshold are too imprecise to estimate the fund's assets from.
MIN_LINE_WEIGHT = 0.002

# Days with a long weight below this threshold carry too little information about the fund's style.
MIN_LONG_WEIGHT = 0.3

# Industry exposures that are equal to this many decimal places are ranked as ties.
_RANK_DECIMALS = 10

_ASSET_SERIES = SeriesSpec(("fund_id",), "nav_date", "assets")


def get_priced_days(
    position_sums: DataFrame, navs: DataFrame, index_daily: DataFrame
) -> DataFrame:
    """Return each fund's positive ``nav_acc`` on the trading days covered by position statements.

    An inner join with the result restricts a fund's daily rows to its analysis days.
    """
    covered_dates = filter_by_dates(
        index_daily.selectExpr("trade_date AS nav_date"), position_sums, "nav_date"
    )
    return filter_by_dates(
        points(navs).select(*FUND_DAY_KEY, "nav_acc"), covered_dates, "nav_date"
    )


def _value_if_type_sql(column: str, *sec_types: int) -> str:
    """Build a SQL expression that is ``column`` for the given security types and null otherwise."""
    return f"if(sec_type IN ({', '.join(map(str, sec_types))}), {column}, NULL)"


def _capital_agg_columns() -> list[Column]:
    return alias_columns(
        long_value=f"coalesce(sum({_value_if_type_sql('market_value', LONG)}), 0)",
        short_value=f"coalesce(sum({_value_if_type_sql('market_value', HEDGE)}), 0)",
        long_weight=deterministic_sum(F.expr(_value_if_type_sql("weight", LONG))),
        short_weight=deterministic_sum(F.expr(_value_if_type_sql("weight", HEDGE))),
        net_weight=deterministic_sum(F.expr(_value_if_type_sql("weight", LONG, HEDGE))),
    )


def aggregate_position_lines(
    positions: DataFrame, bars: DataFrame | None = None, by_industry: bool = True
) -> DataFrame:
    """Sum and count position lines per fund, day and ``sec_type``.

    With ``bars``, also sum the weighted scores for each style; ``by_industry`` then further groups
    long positions by ``industry`` and hedges by ``index_id``. Skew from a widely held security is
    handled by adaptive query execution, which applies because both join inputs are plain tables.
    """
    agg_cols = alias_columns(
        count="count(*)",
        market_value="sum(market_value)",
        weight="sum(weight)",
        unrealised="sum(cost_value - market_value)",
    )
    if bars is None:
        return positions.groupBy(*FUND_DAY_KEY, "sec_type").agg(*agg_cols)
    security_attrs = bars.selectExpr(
        "sec_id", "trade_date AS nav_date", "industry", "scores"
    )
    hedged_index = translate(
        F.expr(_value_if_type_sql("left(sec_id, 2)", HEDGE)), FUTURES_INDICES
    )
    group_cols = alias_columns(
        industry=_value_if_type_sql("industry", LONG), index_id=hedged_index
    )
    return (
        positions.join(security_attrs, ["sec_id", "nav_date"], "left")
        .groupBy(*FUND_DAY_KEY, "sec_type", *(group_cols if by_industry else ()))
        .agg(
            *agg_cols,
            *alias_columns(
                **{style: f"sum(weight * scores.{style})" for style in STYLES}
            ),
        )
    )


def compute_capital_exposure(position_sums: DataFrame) -> DataFrame:
    """Compute each fund's daily long and short value and weight; short weights are negative."""
    return position_sums.groupBy(*FUND_DAY_KEY).agg(*_capital_agg_columns())


def compute_style_exposure(position_sums: DataFrame) -> DataFrame:
    """Compute capital exposure and style tilts: weighted mean long scores minus the neutral score.

    A missing score is treated as 0, and the stock's weight still counts in the denominator.
    """
    weighted_scores = {
        style: f"coalesce(sum({_value_if_type_sql(style, LONG)}), 0)"
        for style in STYLES
    }
    tilts = {
        style: F.try_divide(style, "long_weight") - NEUTRAL_SCORE for style in STYLES
    }
    return (
        position_sums.groupBy(*FUND_DAY_KEY)
        .agg(*_capital_agg_columns(), *alias_columns(**weighted_scores))
        .withColumns(tilts)
    )


def aggregate_industry_weights(position_sums: DataFrame) -> DataFrame:
    """Collect each fund's daily weights into maps by industry (``longs``) and index (``hedges``)."""

    def weight_map_sql(key_col: str) -> str:
        return f"map_from_entries(collect_list(nvl2({key_col}, struct({key_col}, weight), NULL)))"

    weight_maps = alias_columns(
        longs=weight_map_sql("industry"), hedges=weight_map_sql("index_id")
    )
    return position_sums.groupBy(*FUND_DAY_KEY).agg(*weight_maps)


def industry_exposure(industry_weights: DataFrame, index_daily: DataFrame) -> DataFrame:
    """Compute long weight and net exposure after hedge look-through for all industries, held or not.

    ``industry_weights`` is the output of ``aggregate_industry_weights``.
    """
    indices = sorted(set(FUTURES_INDICES.values()))
    industries = index_daily.filter(F.col("index_id").startswith(INDUSTRY_PREFIX))
    index_weights = (
        index_daily.filter(F.col("index_id").isin(indices))
        .selectExpr("index_id", "trade_date AS nav_date", "inline(industry_weights)")
        .groupBy("nav_date", "industry")
        .agg(
            *[
                F.expr(f"sum(weight) FILTER (WHERE index_id = '{index}') AS `{index}`")
                for index in indices
            ]
        )
    )
    long_weight = "coalesce(try_element_at(longs, industry), 0)"
    hedge_weight = " + ".join(
        f"coalesce(try_element_at(hedges, '{index}') * `{index}`, 0)"
        for index in indices
    )
    return (
        industry_weights.withColumn(
            "industries", industries.agg(F.collect_set("index_id")).scalar()
        )
        .withColumn("industry", F.explode("industries"))
        .join(index_weights, ["nav_date", "industry"], "left")
        .selectExpr(
            *FUND_DAY_KEY,
            "industry",
            f"{long_weight} AS long_weight",
            f"{long_weight} + {hedge_weight} AS net_exposure",
        )
    )


def industry_contribution(
    exposure: DataFrame,
    index_daily: DataFrame,
    top_n: int = 3,
    smallest_first: bool = False,
) -> DataFrame:
    """Compute the daily return from the ``top_n`` largest (or smallest) absolute industry exposures."""
    returns = index_daily.filter(
        F.col("index_id").startswith(INDUSTRY_PREFIX)
    ).selectExpr("index_id AS industry", "trade_date AS nav_date", "day_return")
    sort_key = (
        f"{1 if smallest_first else -1} * rint(abs(net_exposure) * 1e{_RANK_DECIMALS})"
    )
    contribution_struct = f"struct({sort_key} AS rank, industry, net_exposure * coalesce(day_return, 0) AS gain)"
    return (
        exposure.join(returns, ["industry", "nav_date"], "left")
        .groupBy(*FUND_DAY_KEY)
        .agg(
            F.expr(
                f"slice(sort_array(collect_list({contribution_struct})), 1, {top_n}) AS bets"
            )
        )
        .selectExpr(
            *FUND_DAY_KEY,
            "bets.industry AS top_industries",
            f"{array_sum('bets.gain')} AS contribution",
        )
    )


def compute_book_values(positions: DataFrame, position_sums: DataFrame) -> DataFrame:
    """Compute daily ``assets`` (the median of market value / weight) and unrealised hedge profit."""
    estimates = positions.filter(F.col("weight") >= MIN_LINE_WEIGHT).selectExpr(
        *FUND_DAY_KEY, "market_value / weight AS estimate"
    )
    daily_totals = position_sums.groupBy(*FUND_DAY_KEY).agg(
        *alias_columns(
            count="sum(count)",
            hedge_level=f"coalesce(sum({_value_if_type_sql('unrealised', HEDGE)}), 0)",
        )
    )
    assets = compute_exact_quantiles(
        estimates, FUND_DAY_KEY, "estimate", {"assets": 0.5}, sizes=daily_totals
    )
    return daily_totals.drop("count").join(assets, FUND_DAY_KEY, "left")


def compute_long_book_returns(book_values: DataFrame) -> DataFrame:
    """Compute the daily change in assets net of hedge profit, as a fraction of that day's assets."""
    window = _ASSET_SERIES.in_order
    asset_change = "if(day_no = 1, 0, assets - previous)"
    return (
        book_values.withColumn("assets", _ASSET_SERIES.carried())
        .select(
            *FUND_DAY_KEY,
            "assets",
            *alias_columns(
                hedge_profit=F.col("hedge_level")
                - F.lag("hedge_level", 1, 0.0).over(window),
                previous=F.lag("assets").over(window),
                day_no=F.row_number().over(window),
            ),
        )
        .selectExpr(
            *FUND_DAY_KEY,
            "assets",
            "hedge_profit",
            f"try_divide({asset_change} - hedge_profit, assets) AS long_return",
        )
    )


def build_regression_inputs(
    style_exposure: DataFrame, returns: DataFrame, zero_low_weight_days: bool = False
) -> DataFrame:
    """Join daily style tilts with the ``response``: the long book's return per unit of weight.

    Days below ``MIN_LONG_WEIGHT`` are dropped, or get a response of 0 with ``zero_low_weight_days``.
    """
    fallback = "0D" if zero_low_weight_days else "NULL"
    response = f"if(long_weight >= {MIN_LONG_WEIGHT}D, long_return / long_weight, {fallback}) AS response"
    return (
        style_exposure.join(returns, FUND_DAY_KEY)
        .selectExpr(*FUND_DAY_KEY, *STYLES, response)
        .dropna()
    )


def fit_style_regression(regression_inputs: DataFrame) -> DataFrame:
    """Fit an OLS regression per fund and return one row per term, with significance statistics.

    Spark aggregates the inputs to means and covariances, and Python solves the funds in batches.
    """
    variables = [*STYLES, "response"]
    pairs = [", ".join(sorted((a, b))) for a in variables for b in variables]
    moments = regression_inputs.groupBy("fund_id").agg(
        *alias_columns(
            days="count(*)",
            counts="count(*)",
            means=f"array({', '.join(f'avg({name})' for name in variables)})",
            covariances=f"array({', '.join(f'covar_pop({pair})' for pair in pairs)})",
        )
    )

    def fit_batch(counts, means, covariances):
        cov_matrices = covariances.reshape(-1, len(variables), len(variables))
        return ordinary_least_squares(counts, means, cov_matrices)._asdict()

    term_stats = ["coefficient", "std_error", "t_value", "p_value"]
    model_stats = ["sigma", "r_squared", "adj_r_squared", "f_statistic"]
    fields = [f"{name} array<double>" for name in term_stats] + [
        f"{name} double" for name in model_stats
    ]
    schema = ", ".join(["determined boolean", *fields])
    return (
        map_row_batches(moments, ["fund_id", "days"], fit_batch, schema)
        .filter("determined")
        .withColumn("term", F.lit(["intercept", *STYLES]))
        .select(
            "fund_id", F.inline(F.arrays_zip("term", *term_stats)), "days", *model_stats
        )
    )


def compute_style_residuals(
    regression_inputs: DataFrame, regression: DataFrame
) -> DataFrame:
    """Compute the daily fitted value and residual for each fund with a fitted regression."""
    coefficients = regression.groupBy("fund_id").agg(
        F.expr("map_from_entries(collect_list(struct(term, coefficient))) AS b")
    )
    fitted = " + ".join(
        ["b['intercept']", *[f"b['{style}'] * {style}" for style in STYLES]]
    )
    return regression_inputs.join(coefficients, "fund_id").selectExpr(
        *FUND_DAY_KEY, f"{fitted} AS fitted", f"response - ({fitted}) AS residual"
    )


def compute_exposure_correlations(
    daily_exposure: DataFrame, index_daily: DataFrame, index_id: str = MARKET_INDEX
) -> DataFrame:
    """Correlate each fund's daily net exposure with its own return and with the market return."""
    market_returns = index_daily.filter(F.col("index_id") == index_id).selectExpr(
        "trade_date AS nav_date", "day_return"
    )
    return (
        daily_exposure.withColumn("fund_return", zero_if_null(NAV_SERIES.past_return()))
        .join(F.broadcast(market_returns), "nav_date", "left")
        .groupBy("fund_id")
        .agg(
            *alias_columns(
                days="count(*)",
                first_date="min(nav_date)",
                last_date="max(nav_date)",
                corr_fund=F.round(correlation("net_weight", "fund_return"), 3),
                corr_market=F.round(correlation("net_weight", "day_return"), 3),
            )
        )
    )
