"""Joins, row numbering and quantiles that tolerate data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, alias_columns
from fundloom.session import fits_broadcast, materialize, has_small_inputs

# Maximum number of keys to salt, which bounds the size of their broadcast. Any remaining key has
# less than 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Target rows per salt bucket. The other side of a hot key is replicated once per bucket.
ROWS_PER_SLICE = 256

# The input of a fan-out join counts as small only below this fraction of the broadcast threshold.
FAN_OUT_SHARE = 0.1

# Maximum number of values per group that a task may hold in memory to compute quantiles.
VALUES_PER_TASK = 200_000


def get_task_count(df: DataFrame, tasks_per_core: int = 1) -> int:
    """Return the session's target number of tasks for a shuffle stage."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def repartition_by_key(df: DataFrame, *keys: str, tasks_per_core: int = 1) -> DataFrame:
    """Repartition by key across all tasks, ahead of an operation that fans out rows.

    Adaptive query execution (AQE) sizes tasks by their input and would coalesce them too far.
    """
    return df.repartition(get_task_count(df, tasks_per_core), *keys)


def distribute_work_units(
    work_units: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Spread small, compute-heavy rows across tasks; uneven workloads need more tasks per core.

    Partitioning by key rather than round-robin keeps the assignment deterministic on task retries.
    Hashing the keys keeps Spark from skipping the shuffle when rows were just grouped by them.
    """
    return work_units.repartition(
        get_task_count(work_units, tasks_per_core), F.xxhash64(*keys)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``left``, which may be skewed on ``keys``, to the lookup table ``right``.

    AQE can't split a hot key when the other side is an aggregate, so hot keys are salted unless
    one side is small. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Pass ``counts``, a precomputed row ``count`` per key, to skip the scan that detects hot keys.
    """
    if has_small_inputs(left) or fits_broadcast(right):
        return left.join(right, list(keys), how)
    salted, replicated = _salt_hot_keys(left, right, list(keys), salt_cols, counts)
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join where each row of ``left`` matches many rows of ``right``, such as a full series.

    Hot keys are salted, and partitions aren't coalesced, since the output far exceeds the input.
    """
    if has_small_inputs(left, FAN_OUT_SHARE):
        return left.join(right, list(keys))
    salted, replicated = _salt_hot_keys(left, right, list(keys), salt_cols)
    keys = [*keys, "_slice"]
    return (
        repartition_by_key(salted, *keys)
        .join(repartition_by_key(replicated, *keys), keys)
        .drop("_slice")
    )


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``left`` by hashing ``salt_cols``, and replicate ``right`` per salt."""
    bucket_count_expr = f"int(least(ceil(count / {ROWS_PER_SLICE}), {4 * get_task_count(left)})) AS _slices"
    counts = left.groupBy(*keys).count() if counts is None else counts
    frequent_keys = counts.filter(f"count > {ROWS_PER_SLICE}")
    top_keys = frequent_keys.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(top_keys.selectExpr(*keys, bucket_count_expr))
    # Rows with a null key never match, so they can go to any salt bucket.
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    num_buckets = F.expr(
        f"coalesce(_slices, if({has_null_key}, {4 * get_task_count(left)}, 1))"
    )
    salt = F.pmod(F.xxhash64(*salt_cols), num_buckets).cast("int")
    all_salts = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    return (
        left.join(hot_keys, keys, "left").withColumn("_slice", salt).drop("_slices"),
        right.join(hot_keys, keys, "left")
        .withColumn("_slice", all_salts)
        .drop("_slices"),
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add the global running sum of an integer ``amount``; ``order_by`` must be a total order.

    Rows are range-partitioned. Each partition computes its own running sum and adds the totals of
    the preceding partitions. Only those totals, one per partition, are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, partition_offset + F.sum(amount).over(window)
    ).drop("_range")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by``, without a single-partition sort."""
    return with_running_total(df, order_by, F.lit(1), output_col)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null values per group, one column per level.

    Spark's ``percentile`` holds a whole group in memory, so groups above ``values_per_task`` use a
    distributed sort and select values by rank instead. Pass ``sizes``, each group's ``count`` or an
    upper bound on it, to skip the scan that detects large groups.
    """
    keys = list(keys)
    values = df.select(*keys, value_col).dropna()
    sizes = values.groupBy(*keys).count() if sizes is None else sizes
    large_groups = sizes.filter(F.col("count") > values_per_task).select(*keys)
    if large_groups.isEmpty():
        return _quantiles_in_memory(values, keys, value_col, levels)
    large_groups = materialize(large_groups)
    small_group_quantiles = _quantiles_in_memory(
        values.join(large_groups, keys, "left_anti"), keys, value_col, levels
    )
    large_group_quantiles = _quantiles_by_rank(
        values.join(large_groups, keys, "left_semi"), keys, value_col, levels
    )
    return small_group_quantiles.unionByName(large_group_quantiles)


def _quantiles_in_memory(df, keys, value_col, levels) -> DataFrame:
    quantiles = df.groupBy(*keys).agg(
        F.percentile(value_col, list(levels.values())).alias("_found")
    )
    return quantiles.selectExpr(
        *keys, *[f"_found[{i}] AS {name}" for i, name in enumerate(levels)]
    )


def _quantiles_by_rank(df, keys, value_col, levels) -> DataFrame:
    value_counts = df.groupBy(*keys, value_col).count()
    ranked = with_running_total(value_counts, [*keys, value_col], "count", "_through")
    group_stats = ranked.groupBy(*keys).agg(
        *alias_columns(_before="min(_through - count)", _size="sum(count)")
    )

    def build_quantile_expr(level: float) -> str:
        position = f"{level}D * (_size - 1)"
        lower = f"min(if(_through - _before > floor({position}), {value_col}, NULL))"
        upper = f"min(if(_through - _before > ceil({position}), {value_col}, NULL))"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return (
        skew_join(ranked, group_stats, keys, [value_col])
        .groupBy(*keys, "_size")
        .agg(
            *alias_columns(
                **{name: build_quantile_expr(level) for name, level in levels.items()}
            )
        )
        .drop("_size")
    )
