"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.sources.schemas import INPUT_TABLES, TABLES

day = date.fromisoformat


def fridays(count: int, start_date: str = "2024-01-05") -> list[date]:
    return [day(start_date) + timedelta(weeks=week) for week in range(count)]


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    date_columns = {field.name for field in arrow_schema if field.type == pa.date32()}
    typed_records = [
        {
            name: (
                day(value) if name in date_columns and isinstance(value, str) else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def make_df(schema_or_table: str, rows: list) -> DataFrame:
    """Create a small DataFrame using a DDL schema or the schema of the named table."""
    schema = (
        TABLES[schema_or_table].schema if schema_or_table in TABLES else schema_or_table
    )
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write the given rows to a data directory and return its path; other input tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, table in INPUT_TABLES.items():
        input_schema = table.schema.partition(",\n\n")[0]
        pq.write_table(
            make_arrow_table(input_schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def override_tables(data_dir: str, output_dir: Path, **tables: pa.Table) -> str:
    """Mirror ``data_dir`` into ``output_dir``, replacing the given tables, and return the new path."""
    output_dir.mkdir()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in tables:
            pq.write_table(tables[path.stem], output_dir / path.name)
        else:
            (output_dir / path.name).symlink_to(path)
    return str(output_dir)


def count_written_rows(root) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in Path(root).rglob("*.parquet")
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def record_writes(monkeypatch) -> list[DataFrame]:
    """Patch ``DataFrameWriter`` and return a list that captures every DataFrame written afterwards."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def measure_shuffle_bytes(action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the shuffle write bytes of each of its stages."""
    sc = SparkSession.active().sparkContext
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = [stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)]
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_ids
    ]


@contextmanager
def unreadable(*places: Path) -> Iterator[None]:
    """Temporarily overwrite a test's own Parquet files with zeros so that any read fails."""
    paths = [path for root in places for path in (root, *root.rglob("*.parquet"))]
    original_contents = {path: path.read_bytes() for path in paths if path.is_file()}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def make_landed_file(
    file_id: int, kind: str, body: str, subject: str | None = None, **extra_fields
) -> dict:
    return {
        "file_id": file_id,
        "kind": kind,
        "body": body,
        "subject": subject,
        **extra_fields,
    }


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, converting dates to ISO strings."""
    collected = (rows.select(*columns) if columns else rows).collect()
    normalized = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in collected
    ]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def run_concurrently(
    request, func: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``func(name)`` in a thread pool for each selected test that uses the calling fixture.

    ``name`` is the test's parameter of that name. Jobs on small tables spend most of their time
    in query planning, so several can share the available cores.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str, **views: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert table equality, ignoring row order and comparing floats to nine significant digits."""
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    nested_columns = [
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    ]
    exact_columns = [
        name
        for name in actual.column_names
        if name not in float_columns + nested_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + nested_columns:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        mismatches = [pair for pair in pairs if pair[0] != pair[1]]
        assert not mismatches, f"{name}: {mismatches[:5]}"
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-11, err_msg=name
        )
