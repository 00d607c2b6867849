"""Build effective-dated clauses from tranche terms and holdings, and upsert balance adjustments.

A clause is an input that affects a series from its effective date, ``since``, onwards. Other
attributes, such as a tranche's name or the amount on a holdings line, can change without
triggering a restatement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.holdings import SNAPSHOT_KEY, aggregate_snapshot_lines
from fundloom.operators.valuation import get_tranches_with_own_code, get_portfolio_terms
from fundloom.settings import CASH

BALANCE_COLUMNS = ("shares", "cash", "other_fee")

# Clause that marks a tranche whose postings are also written to the NAV table.
OWN_CODE_CLAUSE = "own_code"


def build_posting_clauses(tranches: DataFrame) -> DataFrame:
    """Return ``(tranche_id, clause, since, value)`` for all posting inputs except NAVs."""
    started_tranches = tranches.filter("start_date IS NOT NULL")
    entries = started_tranches.selectExpr("tranche_id", "inline(adjustments)").filter(
        "shares IS NOT NULL"
    )
    with_own_code = started_tranches.join(
        get_tranches_with_own_code(tranches), "tranche_id", "left_semi"
    )
    return (
        _build_clause(
            started_tranches,
            "tranche_id",
            "start",
            "start_date",
            "fund_id",
            "shares_confirmed",
        )
        .union(_build_clause(started_tranches, "tranche_id", "end", "end_date"))
        .union(_build_clause(entries, "tranche_id", "entry", "entry_date", "shares"))
        .union(
            _build_clause(with_own_code, "tranche_id", OWN_CODE_CLAUSE, "start_date")
        )
    )


def build_valuation_clauses(tranches: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return ``(portfolio_id, clause, since, value)`` for all valuation inputs except postings.

    Each snapshot yields a single clause, whose value is the sum of the hashes of its tranche ids.
    """
    terms = get_portfolio_terms(tranches, holdings)
    opening_cols = terms.drop("portfolio_id", "start_date", "adjustments").columns
    entries = terms.selectExpr("portfolio_id", "inline(adjustments)")
    tranche_hash = F.when(
        F.col("tranche_id") != CASH, F.xxhash64("tranche_id").cast("decimal(20, 0)")
    )
    checksums = (
        aggregate_snapshot_lines(holdings)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum(tranche_hash).alias("tranches"))
    )
    return (
        _build_clause(terms, "portfolio_id", "start", "start_date", *opening_cols)
        .union(
            _build_clause(
                entries, "portfolio_id", "entry", "entry_date", *BALANCE_COLUMNS
            )
        )
        .union(
            _build_clause(
                checksums, "portfolio_id", "snapshot", "rebalance_date", "tranches"
            )
        )
    )


def get_requested_balances(requests: DataFrame) -> DataFrame:
    """Extract the balances from valuation requests, one row per ``(tranche_id, entry_date)``.

    Each balance comes from the latest request in which it is non-null, with ties broken by the
    highest ``request_id``. A request with a null ``requested_at`` is treated as the oldest.
    """
    sort_key = F.struct("requested_at", "request_id")
    latest_balances = [
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in BALANCE_COLUMNS
    ]
    return (
        requests.dropna(subset=["portfolio_id", "nav_date"])
        .dropna(how="all", subset=BALANCE_COLUMNS)
        .withColumnsRenamed({"portfolio_id": "tranche_id", "nav_date": "entry_date"})
        .groupBy("tranche_id", "entry_date")
        .agg(*latest_balances)
    )


def upsert_adjustments(tranches: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into ``adjustments``, sorted by date, and return only changed tranches.

    An entry overwrites only the balances for which it is non-null on that date. Entries for
    unknown tranches, or dated before a tranche's start, are ignored.
    """
    join_keys = ["tranche_id", "entry_date"]
    start_dates = tranches.select("tranche_id", "start_date").distinct()
    valid_entries = entries.join(start_dates, "tranche_id").filter(
        "entry_date >= start_date"
    )
    existing_entries = tranches.selectExpr(
        "tranche_id", "inline(adjustments)"
    ).distinct()
    old, new = (
        df.select(*join_keys, F.struct(*BALANCE_COLUMNS).alias(side))
        for df, side in ((existing_entries, "old"), (valid_entries, "new"))
    )
    merged_balances = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in BALANCE_COLUMNS
    ]
    return (
        old.join(new, join_keys, "full")
        .groupBy("tranche_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("entry_date", *merged_balances))
            ).alias("adjustments"),
            F.bool_and(F.struct(*merged_balances).eqNullSafe(F.col("old"))).alias(
                "is_unchanged"
            ),
        )
        .filter("NOT is_unchanged")
        .drop("is_unchanged")
    )


def _build_clause(
    df: DataFrame, key_col: str, clause_name: str, date_col: str, *value_cols: str
) -> DataFrame:
    value = F.to_json(F.struct(*value_cols)) if value_cols else F.lit("{}")
    return df.filter(F.isnotnull(date_col)).select(
        key_col,
        F.lit(clause_name).alias("clause"),
        F.col(date_col).alias("since"),
        value.alias("value"),
    )
