"""Position-based performance attribution on each fund's analysis days.

An analysis day is a trading day on which the fund has both positions and a positive NAV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators import attribution
from fundloom.operators.attribution import FUND_DAY_KEY, STYLES
from fundloom.session import materialize, materialize_if_expensive
from fundloom.sources.warehouse import Warehouse


def position_attribution_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every fund's daily exposures, industry contributions and style regression.

    Returns the correlation of each fund's net exposure with its own return and the market return.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    inputs = _AttributionInputs(store, shared=True)
    index_daily = store.read("index_daily")
    daily_exposures = store.replace("daily_exposure", inputs.styles())
    industry_exposures = store.replace("industry_exposure", inputs.industries())
    store.replace(
        "industry_contribution",
        attribution.industry_contribution(industry_exposures, index_daily),
    )
    _run_style_regression(store, daily_exposures, inputs.long_book())
    return attribution.compute_exposure_correlations(daily_exposures, index_daily)


def capital_exposure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fund's daily long, short and net exposure."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    inputs = _AttributionInputs(store, with_bars=False)
    return inputs.on_analysis_days(
        attribution.compute_capital_exposure(inputs.lines)
    ).drop("nav_acc")


def position_style_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the daily momentum, reversal and size exposures of each fund's long book."""
    style_exposures = _AttributionInputs(
        Warehouse(spark, data_dir, warehouse_dir), by_industry=False
    ).styles()
    return style_exposures.select(*FUND_DAY_KEY, "long_weight", *STYLES)


def industry_exposure(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each fund's daily industry weights, with and without index futures look-through."""
    return _AttributionInputs(Warehouse(spark, data_dir, warehouse_dir)).industries()


def industry_contribution(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 3,
) -> DataFrame:
    """Compute the daily return contribution of each fund's ``top`` largest industry exposures."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    industry_exposures = _AttributionInputs(store).industries()
    return attribution.industry_contribution(
        industry_exposures, store.read("index_daily"), top
    )


def long_book_return(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each fund's estimated assets, daily hedge P&L and daily long-book return."""
    return _AttributionInputs(
        Warehouse(spark, data_dir, warehouse_dir), with_bars=False
    ).long_book()


def style_regression(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Regress each fund's long-book return on its style exposures; write the fit and residuals."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    inputs = _AttributionInputs(store, by_industry=False, shared=True)
    return _run_style_regression(store, inputs.styles(), inputs.long_book())


class _AttributionInputs:
    """Aggregated fund position lines and the daily results derived from them.

    Set ``shared`` when several results reuse the inputs, so that the position lines and analysis
    days are computed only once.
    """

    def __init__(
        self,
        store: Warehouse,
        with_bars: bool = True,
        by_industry: bool = True,
        shared: bool = False,
    ):
        self._positions = store.read("positions")
        self._index_daily = store.read("index_daily")
        bars = store.read("security_daily") if with_bars else None
        lines = attribution.aggregate_position_lines(self._positions, bars, by_industry)
        self.lines = materialize(lines) if shared else lines
        date_source = self.lines if shared else self._positions
        analysis_days = attribution.get_priced_days(
            date_source, store.read("fund_navs"), self._index_daily
        )
        self._days = (
            materialize_if_expensive(analysis_days) if shared else analysis_days
        )

    def on_analysis_days(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._days, FUND_DAY_KEY)

    def styles(self) -> DataFrame:
        return self.on_analysis_days(attribution.compute_style_exposure(self.lines))

    def industries(self) -> DataFrame:
        industry_weights = self.on_analysis_days(
            attribution.aggregate_industry_weights(self.lines)
        )
        return attribution.industry_exposure(industry_weights, self._index_daily)

    def long_book(self) -> DataFrame:
        book_values = attribution.compute_book_values(self._positions, self.lines)
        return attribution.compute_long_book_returns(self.on_analysis_days(book_values))


def _run_style_regression(
    store: Warehouse, style_exposures: DataFrame, returns: DataFrame
) -> DataFrame:
    observations = materialize(
        attribution.build_regression_inputs(style_exposures, returns)
    )
    regression = store.replace(
        "style_regression", attribution.fit_style_regression(observations)
    )
    store.replace(
        "style_residuals", attribution.compute_style_residuals(observations, regression)
    )
    return regression
