"""Helpers for running NumPy kernels on DataFrame rows via ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Sequence | np.ndarray]


def flat_map_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Expand each row into the rows that ``func`` yields for it, keeping ``passthrough_cols``.

    Intended for compute-heavy rows, such as a block of simulation paths. ``func`` receives the
    row's other columns as keyword arguments, with arrays as NumPy arrays, and yields chunks of
    columns named as in ``schema``. NaN becomes null, and a matrix becomes an array column. Chunks
    are streamed, so a task holds only one in memory at a time.
    """
    input_cols = [name for name in df.columns if name not in passthrough_cols]
    result_schema = _result_schema(df, passthrough_cols, schema)
    arrow_schema = to_arrow_schema(result_schema)
    output_fields = list(arrow_schema)[len(passthrough_cols) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for chunk in func(
                    **{name: _scalar_to_argument(batch[name][i]) for name in input_cols}
                ):
                    arrays = [
                        _to_arrow_array(chunk[field.name], field.type)
                        for field in output_fields
                    ]
                    passthrough_arrays = [
                        pa.repeat(batch[name][i], len(arrays[0]))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        passthrough_arrays + arrays, schema=arrow_schema
                    )

    return df.mapInArrow(process_batches, result_schema)


def map_row_batches(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply a vectorized ``func`` to each batch, returning ``passthrough_cols`` and its output.

    ``func`` receives the other columns as keyword arguments, with one entry per row. A column of
    equal-length arrays is passed as a matrix.
    """
    input_cols = [name for name in df.columns if name not in passthrough_cols]
    result_schema = _result_schema(df, passthrough_cols, schema)
    arrow_schema = to_arrow_schema(result_schema)
    output_fields = list(arrow_schema)[len(passthrough_cols) :]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = func(
                **{name: _arrow_to_numpy(batch[name]) for name in input_cols}
            )
            arrays = [
                _to_arrow_array(outputs[field.name], field.type)
                for field in output_fields
            ]
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + arrays, schema=arrow_schema
            )

    return df.mapInArrow(process_batches, result_schema)


def _result_schema(
    df: DataFrame, passthrough_cols: Sequence[str], schema: str
) -> StructType:
    passthrough_fields = [df.schema[name] for name in passthrough_cols]
    return StructType(
        passthrough_fields + StructType.fromDDL(schema).fields
    ).toNullable()


def _arrow_to_numpy(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.ListArray):
        return _arrow_to_numpy(values.flatten()).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def _scalar_to_argument(value: pa.Scalar):
    if isinstance(value, pa.ListScalar) and value.is_valid:
        return value.values.to_numpy(zero_copy_only=False)
    return value.as_py()


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, _to_arrow_array(values.ravel(), data_type.value_type), data_type
        )
    return pa.array(values, data_type, from_pandas=True)
