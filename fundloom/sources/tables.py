"""Batch and streaming readers for the declared tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fundloom.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. Downstream filters and projections are pushed down."""
    return spark.read.schema(TABLES[name].schema).parquet(f"{data_dir}/{name}.parquet")


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create a DataFrame with a declared table's schema that the optimizer knows to be empty."""
    empty_array_sql = f"CAST(array() AS array<struct<{TABLES[name].schema}>>)"
    return spark.sql(f"SELECT inline({empty_array_sql}) LIMIT 0")


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to a declared table's schema, keeping any extra columns at the end.

    Missing columns are filled with nulls, but a missing key column raises ``ValueError``.
    """
    input_columns = df.columns
    if missing_keys := [
        column for column in TABLES[name].key if column not in input_columns
    ]:
        raise ValueError(f"Rows for {name} lack the key columns {missing_keys}.")
    declared_types = dict(create_empty_table(df.sparkSession, name).dtypes)
    casts = [
        f"CAST({f'`{column}`' if column in input_columns else 'NULL'} AS {data_type}) AS `{column}`"
        for column, data_type in declared_types.items()
    ]
    return df.selectExpr(
        *casts,
        *[f"`{column}`" for column in input_columns if column not in declared_types],
    )


def read_external(
    spark: SparkSession, name: str, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a declared table from any Spark source, such as ``jdbc``, ``orc``, ``csv`` or ``json``.

    For JDBC, set ``partitionColumn`` and its bounds, or a single task reads the whole table.
    """
    reader = spark.read.format(source_format).options(**options)
    if source_format != "jdbc":
        reader = reader.schema(TABLES[name].schema)
    return conform_to_schema(reader.load(), name)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of a declared table from Parquet files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(TABLES[name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
