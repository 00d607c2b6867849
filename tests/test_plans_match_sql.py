"""Every job must have a scalable query plan and match its reference SQL, where one exists."""

import inspect
import re
from collections import defaultdict
from threading import get_ident

import pytest
from pyspark.sql import DataFrameWriter

from fundloom.cli import get_commands
from fundloom.plans import returns, sql, valuation
from tests.support import (
    assert_same_rows,
    configured,
    physical_plan,
    run_sql,
    run_concurrently,
)

STATEMENTS = sql.load_sql_statements()
SQL_JOB_NAMES = [name for name in get_commands() if name in STATEMENTS]
JOBS_WITHOUT_REQUIRED_OPTIONS = [
    name
    for name, job in get_commands().items()
    if all(
        p.default is not p.empty
        for p in list(inspect.signature(job).parameters.values())[2:]
    )
]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def realistic_results(spark, sample_dir, request):
    yield from run_concurrently(
        request, lambda name: get_commands()[name](spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def large_data_results(spark, awkward_dir, request):
    """Yield each job's result and all its physical plans, with auto-broadcast joins disabled."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    written_dfs_by_thread = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs_by_thread[get_ident()].append(df)
        original_init(writer, df)

    def run_job(name):
        result_df = get_commands()[name](spark, awkward_dir)
        plans = [
            physical_plan(df)
            for df in (*written_dfs_by_thread.pop(get_ident(), []), result_df)
        ]
        return result_df.toArrow(), "\n".join(plans)

    with configured(spark, spark_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr("fundloom.operators.skew.ROWS_PER_SLICE", 2)
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_on_realistic_data(realistic_results, sample_dir, name):
    result = realistic_results[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(STATEMENTS[name], sample_dir))


@pytest.mark.parametrize("name", JOBS_WITHOUT_REQUIRED_OPTIONS)
def test_large_data_plan_is_scalable_and_matches_sql_on_edge_cases(
    large_data_results, awkward_dir, name
):
    result, plans = large_data_results[name].result()
    if name in STATEMENTS:
        assert_same_rows(result, run_sql(STATEMENTS[name], awkward_dir))
    assert not UNSCALABLE_PLAN_PATTERN.search(plans)
    if get_commands()[name].__module__ == valuation.__name__:
        assert not re.search("Python|Pandas|InArrow", plans)
    if name == "position_attribution_report":
        assert len(re.findall(r"FileScan.*/positions\.parquet", plans)) == 2
        assert re.findall(r"MapInArrow run\((.*?)\)", re.sub(r"#\d+L?", "", plans)) == [
            "fund_id, days, counts, means, covariances"
        ]


def test_detects_unscalable_plans(spark):
    df = spark.range(3)
    assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(df.join(df.toDF("other"))))
    for window_expr in ("sum(id) OVER ()", "rank() OVER (ORDER BY id)"):
        assert UNSCALABLE_PLAN_PATTERN.search(physical_plan(df.selectExpr(window_expr)))


def test_performance_report_prunes_scan_and_shuffles_once(spark, sample_dir):
    plan = physical_plan(returns.performance_report(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "GreaterThan(nav_acc,0.0)" in plan
    assert "ReadSchema: struct<fund_id:string,nav_date:date,nav_acc:double>" in plan


def test_recent_navs_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = physical_plan(returns.recent_navs(spark, sample_dir))
    assert re.search(r"(?s)Exchange.*WindowGroupLimit.*Partial", plan)
