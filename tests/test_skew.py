import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.operators import skew
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture
def lopsided(spark, configure):
    """Return 30,000 skewed rows, half sharing one hot key, and disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 1001, 7)) AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, lopsided, how):
    right_df = spark.range(1200).selectExpr("nullif(id % 600, 9) AS k", "id AS v")
    joined_df = skew.skew_join(lopsided, right_df, ["k"], ["id"], how)
    assert_same_rows(joined_df.toArrow(), lopsided.join(right_df, "k", how).toArrow())


def test_fan_out_join_distributes_hot_key_across_partitions(spark, lopsided, configure):
    configure("spark.sql.shuffle.partitions", "16")
    right_df = spark.range(3003).selectExpr("id % 1001 AS k", "id AS v")
    joined_df = skew.fan_out_join(lopsided, right_df, ["k"], ["id"])
    assert_same_rows(joined_df.toArrow(), lopsided.join(right_df, "k").toArrow())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_work_units_are_repartitioned_after_group_by(spark):
    work_units_df = skew.distribute_work_units(
        spark.range(900).groupBy(F.expr("id % 90 AS k")).count(), "k"
    )
    assert (
        work_units_df.rdd.getNumPartitions() == skew.get_task_count(work_units_df) > 1
    )


def test_global_row_numbers_are_consecutive_across_partitions(lopsided, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = collect_sorted_rows(
        skew.with_global_row_number(lopsided, [F.desc_nulls_last("k"), "id"], "n"),
        "n",
        "k",
        "id",
    )
    sorted_rows = sorted(
        numbered_rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    )
    assert [row[0] for row in sorted_rows] == list(range(1, 30_001))


@pytest.mark.parametrize("values_per_task", [0, 50, 10_000])
def test_quantiles_are_exact_whether_or_not_group_fits_in_one_task(
    configure, values_per_task
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = np.random.default_rng(4)
    groups = {
        "big": rng.normal(size=2000),
        "lone": [3.0],
        "pair": [1.0, 2.0],
        "ties": rng.integers(4, size=301),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [
        ("big", None),
        ("none", None),
    ]
    probabilities = {"least": 0.0, "low": 0.05, "middle": 0.5, "greatest": 1.0}
    actual = collect_sorted_rows(
        skew.compute_exact_quantiles(
            make_df("k string, v double", rows),
            ["k"],
            "v",
            probabilities,
            values_per_task,
        )
    )
    assert [row[0] for row in actual] == list(groups)
    for key, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values())), rel=1e-12
        )
