"""Arrow batch processing and checkpointing helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.operators.skew import skew_join
from fundloom.session import materialize, has_small_inputs

ColumnBatch = Mapping[str, Sequence | np.ndarray | pa.Array]

# Approximate bytes of text a task receives (batch) and processes (slice) at a time, unless a single
# text is larger. Arrays derived from a slice take about 20 times its size.
BATCH_BYTES, SLICE_BYTES = 2 << 20, 1 << 20

# Inputs below this multiple of the broadcast threshold have too few file splits to use all cores.
_SMALL_INPUT_SPLITS = 4

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def prepare_for_udf(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for an expensive UDF by repartitioning small inputs across all cores.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """
    spark = rows.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    if has_small_inputs(rows, _SMALL_INPUT_SPLITS):
        return rows.repartition(spark.sparkContext.defaultParallelism)
    return rows


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, clean up upstream shuffle files, and read it back."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # Rows can be megabytes each, so Parquet must check the page size from the first row.
        return materialize(rows, {"parquet.page.size.row.check.min": "1"})


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. With concurrent writes, only the one that enabled it resets it."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus, regardless of its current size.

    Spark would otherwise choose by size on disk, which underestimates highly compressible rows.
    """
    return rows.hint("merge")


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into contiguous slices of about ``target_bytes`` each."""
    cum_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    total_bytes = cum_bytes[-1] if len(texts) else 0
    num_slices = max(1, round(total_bytes / target_bytes))
    bounds = np.searchsorted(
        cum_bytes, np.arange(1, num_slices) * total_bytes / num_slices
    )
    return [
        slice(start, end)
        for start, end in pairwise(sorted({0, *bounds.tolist(), len(texts)}))
    ]


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the size of each list."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def with_computed_columns(
    rows: DataFrame,
    text_col: Column,
    compute: Callable[[pa.Array], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Add or replace columns by applying ``compute`` to slices of ``text_col``.

    Only the text is sent to Python, so column pruning and predicate pushdown still apply to the
    other columns.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[s]), arrow_schema)
            for s in slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_col = compute_udf(text_col)
    return prepare_for_udf(rows).withColumns(
        {name: result_col[name] for name in spark_schema.names}
    )


def map_partitions(
    rows: DataFrame,
    produce: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``produce`` to each partition's Arrow batches and return its output as a DataFrame."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(chunk, arrow_schema) for chunk in produce(batches))

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame,
    produce: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``produce`` to each Arrow batch of ``rows`` and return its output as a DataFrame."""
    return map_partitions(
        rows, lambda batches: chain.from_iterable(map(produce, batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    produce: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str | StructType,
) -> DataFrame:
    """Group by ``keys`` and apply ``produce`` to each group. The caller must bound group sizes."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(produce(pa.concat_batches(group.to_batches())), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def balanced_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` (id, label) rows, balanced across labels as far as counts allow.

    Hashing the ID gives each row a pseudorandom rank within its label, so the sample is independent
    of partitioning and only the lowest ranks need sorting. The result has a broadcast hint, which
    is safe because its size is bounded.
    """
    labeled_df = df.select("id", "label").dropna()
    counts_df = labeled_df.groupBy("label").count()
    rank = F.expr("shiftrightunsigned(xxhash64(id), 11) / pow(2, 53) * count")
    candidates_df = skew_join(labeled_df, counts_df, ["label"], ["id"]).where(
        rank < 2 * size + 100
    )
    return F.broadcast(
        candidates_df.orderBy(rank, "id", "label").limit(size).select("id", "label")
    )
