"""Market master data: stocks, futures contracts, dividends and quotes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import null_if_unknown_date
from fundloom.functions.text import (
    extract_leading_number,
    extract_product_root,
    translate,
)
from fundloom.operators.merge import keep_first_per_key, upsert
from fundloom.operators.skew import skew_join
from fundloom.session import materialize_if_expensive
from fundloom.settings import FUTURES_INDICES

DIVIDEND_AMOUNTS = ("cash_before_tax", "cash_after_tax", "stock_ratio")
DIVIDEND_DATES = (
    "disclosure_date",
    "proposal_date",
    "meeting_date",
    "implementation_date",
    "record_date",
    "ex_date",
    "pay_date",
    "listing_date",
)

# A dividend with none of these dates never got past the proposal stage.
_PAYOUT_DATES = ["ex_date", "pay_date", "implementation_date", "record_date"]


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter securities or bars to one kind: ``stock``, ``future`` or ``structured``."""
    return df.filter(F.col("kind") == kind)


def get_index_closes(
    index_daily: DataFrame, index_id: str, date_alias: str, close_alias: str
) -> DataFrame:
    """Return one index's positive closing prices under the given aliases, with a broadcast hint.

    The result has one row per trading day, so it stays small regardless of table size.
    """
    closes = index_daily.filter(
        (F.col("index_id") == index_id) & (F.col("close_price") > 0)
    )
    return F.broadcast(
        closes.selectExpr(
            f"trade_date AS {date_alias}", f"close_price AS {close_alias}"
        )
    )


def upsert_stock_master(
    stocks: DataFrame, listings: DataFrame, details: DataFrame
) -> DataFrame:
    """Upsert ``details`` into the stock master for every ``sec_id`` that appears in ``listings``.

    Matched rows are fully replaced. ``outcome`` is ``inserted``, ``replaced`` or ``kept``.
    """
    existing = stocks.selectExpr(
        "sec_id", "sec_name", "list_date", "end_date", "'kept' AS outcome"
    )
    updates = (
        details.join(listings.select("sec_id").distinct(), "sec_id", "left_semi")
        .join(stocks.selectExpr("sec_id", "'replaced' AS outcome"), "sec_id", "left")
        .fillna({"outcome": "inserted"})
    )
    master = upsert(existing, updates, ["sec_id"])
    return master.withColumns(
        {name: null_if_unknown_date(name) for name in ("list_date", "end_date")}
    )


def enrich_contracts(
    contracts: DataFrame, index_by_root: Mapping[str, str] = FUTURES_INDICES
) -> DataFrame:
    """Add ``product_root``, ``tick_size`` and ``index_id``, and drop the free-text ``tick``."""
    root = extract_product_root("sec_id")
    return contracts.withColumns(
        {
            "product_root": root,
            "tick_size": extract_leading_number("tick"),
            "index_id": translate(root, index_by_root),
        }
    ).drop("tick")


def _is_listed(day: Column) -> Column:
    """Return whether the stock was listed before ``day`` and not delisted on or before it."""
    return (F.col("list_date") < day) & F.coalesce(
        null_if_unknown_date("end_date") > day, F.lit(True)
    )


def get_listed_universe(stocks: DataFrame, report_dates: Sequence[date]) -> DataFrame:
    """Return a ``(report_date, sec_id)`` row for each report date on which a stock was listed."""
    dates = F.array(*map(F.lit, report_dates)).cast("array<date>")
    return stocks.select(
        F.explode(F.filter(dates, _is_listed)).alias("report_date"), "sec_id"
    )


def get_paid_dividends(dividends: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return distinct dividends with a payout date, for stocks listed on their ``report_date``."""
    records = dividends.select(
        "sec_id", *DIVIDEND_AMOUNTS, *DIVIDEND_DATES, "report_date"
    )
    paid = materialize_if_expensive(records.distinct()).dropna(
        "all", subset=_PAYOUT_DATES
    )
    listing_periods = stocks.select("sec_id", "list_date", "end_date")
    return (
        skew_join(paid, listing_periods, ["sec_id"], paid.columns)
        .filter(_is_listed(F.col("report_date")))
        .drop("report_date", "list_date", "end_date")
        .distinct()
    )


def select_quotes_by_priority(securities: DataFrame, **sources: DataFrame) -> DataFrame:
    """Return the quote for each ``sec_id`` in ``securities`` from the first source that has one.

    ``quote_source`` is that source's keyword, or ``none``. Within a source, the quote with the
    highest ``file_id`` takes precedence.
    """
    candidates = None
    for rank, (name, quotes) in enumerate(sources.items()):
        tagged = quotes.selectExpr(f"'{name}' AS quote_source", "*", f"{rank} AS _rank")
        candidates = tagged if candidates is None else candidates.unionByName(tagged)
    preferred_quotes = keep_first_per_key(
        candidates, ["sec_id"], "_rank", F.bitwise_not("file_id")
    ).drop("_rank", "file_id")
    return (
        securities.select("sec_id")
        .distinct()
        .join(preferred_quotes, "sec_id", "left")
        .fillna({"quote_source": "none"})
    )
