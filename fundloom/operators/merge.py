"""Deduplication and merge operations for keyed tables. All are pure and idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, alias_columns


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value.

    Uses an aggregate rather than a window, so duplicates are dropped before the shuffle.
    """
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` value."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def _deduplicate_by_key(df, keys, agg_func, order_by) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    if value_cols and len(order_by) == 1 and isinstance(order_by[0], str):
        # Per-column aggregates let Spark prune columns and aggregate numeric ones without sorting.
        return df.groupBy(*keys).agg(
            *[agg_func(name, *order_by).alias(name) for name in value_cols]
        )
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, to find inserts or apply deletes."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and fully replace existing ones, so columns missing from ``updates`` are null.

    With only the series ID as ``keys``, this replaces the full history of each incoming series.
    """
    return anti_join(target, updates, keys).unionByName(
        updates, allowMissingColumns=True
    )


def apply_patch(target: DataFrame, patch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return only the ``target`` rows that match ``patch``, updated with its column values."""
    patched_cols = [column for column in patch.columns if column not in keys]
    return target.drop(*patched_cols).join(patch, list(keys))


def compute_changeset(
    current: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that turn ``current`` into ``desired``, using the columns of ``current``.

    Inserts are flagged ``is_new``. Deletes are flagged ``is_gone`` and have null values.
    """
    values = F.struct(*[column for column in current.columns if column not in keys])
    return (
        current.select(*keys, values.alias("_old"))
        .join(desired.select(*keys, values.alias("_new")), list(keys), "full")
        .filter("_old IS DISTINCT FROM _new")
        .selectExpr(
            *keys, "_new.*", "_old IS NULL AS is_new", "_new IS NULL AS is_gone"
        )
    )


def with_latest_deletion(
    df: DataFrame, deletions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add ``cleared_by``: the highest ``file_id`` among the deletions that cover a row, or null.

    ``deletions`` has the columns ``(key, file_id, date_from, date_to)``; null dates delete the
    whole series. This gives the result of applying files sequentially, without a loop. Ranges are
    bucketed by month and deduplicated, so each row is checked against at most 496 ranges (all
    possible day ranges in a month), regardless of the number of files.
    """
    full_deletions = (
        deletions.filter("date_from IS NULL")
        .groupBy(key)
        .agg(F.max("file_id").alias("_wiped_by"))
    )
    monthly_ranges = (
        deletions.selectExpr(
            "*",
            f"explode(sequence({_month('date_from')}, {_month('date_to')})) AS _month",
        )
        .groupBy(
            key,
            "_month",
            *alias_columns(
                first_day=f"if(_month = {_month('date_from')}, day(date_from), 1)",
                last_day=f"if(_month = {_month('date_to')}, day(date_to), 31)",
            ),
        )
        .agg(F.max("file_id").alias("file_id"))
        .groupBy(key, "_month")
        .agg(F.expr("collect_list(struct(first_day, last_day, file_id)) AS _ranges"))
    )
    matching_files_sql = f"filter(_ranges, r -> day({date_col}) BETWEEN r.first_day AND r.last_day).file_id"
    return (
        df.withColumn("_month", F.expr(_month(date_col)))
        .join(full_deletions, key, "left")
        .join(monthly_ranges, [key, "_month"], "left")
        .selectExpr(
            *df.columns,
            f"greatest(_wiped_by, array_max({matching_files_sql})) AS cleared_by",
        )
    )


def _month(date_col: str) -> str:
    return f"(year({date_col}) * 12 + month({date_col}))"
