"""Operators on the fund master: managers, display names, search and access control."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, alias_columns
from fundloom.functions.dates import null_if_unknown_date
from fundloom.functions.text import contains_term, translate
from fundloom.operators.holdings import get_latest_snapshot, with_fund_ids
from fundloom.operators.merge import anti_join
from fundloom.operators.skew import (
    fan_out_join,
    with_global_row_number,
    with_running_total,
    skew_join,
)
from fundloom.session import materialize_if_expensive
from fundloom.settings import CASH, STRATEGY_LABELS

# A fund is active if its latest NAV is less than this many days old.
ACTIVE_DAYS = 30

# Rank assigned to a fund whose strategy mix was seeded rather than researched.
SEEDED_RANK = 4


def compute_manager_activity(
    funds: DataFrame, navs: DataFrame, as_of: date
) -> DataFrame:
    """Count total, live and active funds per manager, with the id and status from its funds.

    Managers whose name is masked with ``*`` are excluded.
    """
    recent_navs = navs.filter(F.col("nav_date") > as_of - timedelta(ACTIVE_DAYS))
    active_funds = recent_navs.selectExpr("fund_id", "true AS is_active").distinct()
    return (
        funds.filter("NOT contains(manager, '*')")
        .join(active_funds, "fund_id", "left")
        .groupBy("manager")
        .agg(
            *alias_columns(
                manager_id="min(manager_id)",
                review_status="max(review_status)",
                funds_total="count(*)",
                funds_live=F.count("*")
                - F.count_if(null_if_unknown_date("maturity_date") <= as_of),
                funds_active="count(is_active)",
            )
        )
    )


def sync_managers(
    registry: DataFrame, activity: DataFrame, funds: DataFrame
) -> DataFrame:
    """Build registry rows for the managers in ``activity``, with an ``is_new`` flag.

    Registered managers keep their id and status. Managers with no existing id get status 0 and
    sequential ids in name order, starting after the highest id in ``registry`` and ``funds``.
    """
    registered = registry.selectExpr(
        "manager", "manager_id AS known_id", "review_status AS known_status"
    )
    managers = activity.join(registered, "manager", "left").withColumn(
        "is_new", F.expr("known_id IS NULL AND manager_id IS NULL")
    )
    used_ids = funds.select("manager_id").union(registry.select("manager_id"))
    max_id = used_ids.selectExpr("coalesce(max(manager_id), 0)").scalar()
    return with_running_total(
        managers, ["manager"], F.expr("int(is_new)"), "newcomers"
    ).select(
        "manager",
        F.coalesce("known_id", "manager_id", max_id + F.col("newcomers")).alias(
            "manager_id"
        ),
        "is_new",
        F.expr("if(is_new, 0, coalesce(known_status, review_status)) AS review_status"),
        "funds_total",
        "funds_live",
        "funds_active",
    )


def get_missing_manager_links(funds: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(fund_id, manager_id)`` for funds not yet linked to their registered manager."""
    unlinked_funds = funds.filter("manager_id IS NULL").select("fund_id", "manager")
    managers = registry.select("manager", "manager_id")
    return skew_join(unlinked_funds, managers, ["manager"], ["fund_id"]).drop("manager")


def count_funds_by_strategy(funds: DataFrame) -> DataFrame:
    """Count funds per manager and strategy, and add the strategy's display label."""
    label = F.coalesce(translate("strategy", STRATEGY_LABELS), "strategy", F.lit(""))
    counts = funds.filter("manager IS NOT NULL").groupBy("manager", "strategy").count()
    return counts.select(
        "manager", "strategy", *alias_columns(strategy_label=label, fund_count="count")
    )


def get_review_pools(funds: DataFrame, status: int | None = None) -> DataFrame:
    """Return registered managers with their review pool size, optionally filtered by status."""
    managers = (
        funds.filter("manager_id IS NOT NULL")
        .groupBy("manager_id")
        .agg(
            *alias_columns(
                manager="min(manager)",
                review_status="max(review_status)",
                fund_count="count(*)",
                in_house_funds="count_if(in_house)",
            )
        )
    )
    if status is not None:
        managers = managers.filter(F.col("review_status") == status)
    pool_sizes = managers.groupBy("review_status").agg(F.count("*").alias("pool_size"))
    return skew_join(managers, pool_sizes, ["review_status"], ["manager_id"]).select(
        "manager_id",
        "manager",
        "review_status",
        "pool_size",
        "fund_count",
        "in_house_funds",
    )


def seed_mixes(
    funds: DataFrame, mixes: DataFrame, rank: int = SEEDED_RANK
) -> DataFrame:
    """Build a 100% strategy row at inception, with a rank, for each classified fund with no mix."""
    seeds = funds.select(
        "fund_id",
        *alias_columns(
            mix_date=null_if_unknown_date("inception_date"),
            strategy="strategy",
            pct="100D",
            fund_rank=F.lit(rank),
        ),
    )
    return anti_join(seeds.dropna(), mixes, ["fund_id"])


def get_code_names(funds: DataFrame, tranches: DataFrame) -> DataFrame:
    """Return every fund and tranche ``code`` with its staff and guest display names.

    A code that identifies both is treated as a fund. A fund's guest name is its alias, falling
    back to its name. A tranche's guest name is its fund's alias, with no fallback.
    """
    fund_names = funds.selectExpr(
        "fund_id AS code",
        "'fund' AS code_type",
        "fund_name AS staff_name",
        "coalesce(alias_name, fund_name) AS guest_name",
    )
    tranche_only_codes = anti_join(
        tranches.withColumnRenamed("tranche_id", "code"), fund_names, ["code"]
    )
    aliases = funds.selectExpr("fund_id", "alias_name AS guest_name")
    tranche_names = skew_join(
        tranche_only_codes, aliases, ["fund_id"], ["code"], "left"
    ).selectExpr(
        "code", "'tranche' AS code_type", "tranche_name AS staff_name", "guest_name"
    )
    return fund_names.unionByName(tranche_names)


def build_name_directory(
    used_codes: DataFrame, funds: DataFrame, tranches: DataFrame
) -> DataFrame:
    """Extend ``get_code_names`` with any other ``code`` in ``used_codes``, as type ``unknown``."""
    codes = used_codes.select("code").dropna().distinct()
    return (
        get_code_names(funds, tranches)
        .join(codes, "code", "full")
        .fillna({"code_type": "unknown"})
    )


def get_grants(funds: DataFrame) -> DataFrame:
    """Return a distinct ``(user_id, code)`` pair for each portfolio and user who may view it."""
    return funds.selectExpr(
        "explode(array_distinct(viewers)) AS user_id", "fund_id AS code"
    )


def resolve_entitlements(
    funds: DataFrame, holdings: DataFrame, tranches: DataFrame
) -> DataFrame:
    """Expand grants into the distinct ``(user_id, code)`` pairs they give access to.

    A grant covers the portfolio, every tranche it ever held and the underlying funds of its current
    tranches. Access is not transitive: it doesn't extend to the holdings of a held portfolio.
    """
    viewers = get_grants(funds).withColumnRenamed("code", "portfolio_id")
    granted_portfolios = funds.filter("size(viewers) > 0").selectExpr(
        "fund_id AS portfolio_id", "fund_id AS code"
    )
    not_cash = F.col("tranche_id") != CASH
    held_tranches = holdings.filter(not_cash).selectExpr(
        "portfolio_id", "tranche_id AS code"
    )
    underlying_funds = with_fund_ids(
        get_latest_snapshot(holdings).filter(not_cash), tranches
    )
    codes = (
        granted_portfolios.union(held_tranches)
        .union(underlying_funds.select("portfolio_id", "fund_id"))
        .distinct()
    )
    entitlements = fan_out_join(
        materialize_if_expensive(codes), viewers, ["portfolio_id"], ["code"]
    )
    return entitlements.select("user_id", "code").distinct()


def filter_visible_to_user(
    df: DataFrame, code_col: str, permissions: DataFrame, user_id: str
) -> DataFrame:
    """Keep rows whose ``code_col`` is in the user's ``permissions`` (grants or entitlements)."""
    allowed_codes = permissions.filter(F.col("user_id") == user_id).select(
        F.col("code").alias(code_col)
    )
    return df.join(allowed_codes, code_col, "left_semi").select(*df.columns)


def search(df: DataFrame, columns: Sequence[str], term: str) -> DataFrame:
    """Return rows where any of ``columns`` contains ``term``, or all rows if ``term`` is empty."""
    if not term:
        return df
    return df.filter(reduce(or_, [contains_term(name, term) for name in columns]))


def paginate(
    df: DataFrame, matches: DataFrame, order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add ``row_no``, ``page_no`` and the row counts of ``df`` and ``matches`` to ``matches``."""
    page_no = F.expr(f"(row_no - 1) DIV {page_size} + 1 AS page_no")
    numbered = with_global_row_number(matches, order_by, "row_no")
    return numbered.select("*", page_no, *_row_count_columns(df, numbered))


def get_page(
    df: DataFrame,
    matches: DataFrame,
    order_by: Sequence[ColumnOrName],
    page_no: int,
    page_size: int,
) -> DataFrame:
    """Return one page of ``matches`` with the row counts of ``df`` and ``matches``.

    Only the rows up to that page are sorted.
    """
    page = matches.orderBy(*order_by).offset((page_no - 1) * page_size).limit(page_size)
    return page.select("*", *_row_count_columns(df, matches))


def _row_count_columns(df: DataFrame, matches: DataFrame) -> list[Column]:
    return alias_columns(
        total_count=df.selectExpr("count(*)").scalar(),
        match_count=matches.selectExpr("count(*)").scalar(),
    )
