"""PCA whitening of embeddings, using an exact covariance independent of row order and row count.

Vectors are quantized to integers. Tasks accumulate only sums of squares of centred values, for each
dimension and each pairwise sum of dimensions, and the polarisation identity
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2`` yields the off-diagonal entries. No rounding
occurs until the final matrix is passed to ``eigh``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions import with_columns_no_pushdown
from fundloom.llm.batches import (
    ColumnBatch,
    to_list_array,
    quoted_col,
    prepare_for_udf,
    map_batches,
    map_partitions,
    checkpoint_and_cleanup,
)

COMPONENTS = 16

# Bound on the magnitude of quantized values, so the sum of two centred values fits in 64 bits.
GRID_LIMIT = 2**60

# Arbitrary-precision sums are split into digits of this many bits, which Spark sums as decimals.
_DIGIT_BITS = 62

# A saved model has one row per dimension. Sums are stored as strings because they are unbounded.
_MODEL_SCHEMA = """dimension int, sum string, axes array<double>, variances array<double>, count long,
    total_variance double, identity_error double, scale double, offset long"""

_BATCH_ROWS = 1024
_MAX_DECIMAL = 10**38 - 1


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a vector element ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: float = 64
    offset: int = 1_000_000

    def points(self, df: DataFrame, vector_col: str, *extra_cols: Column) -> DataFrame:
        """Return ``extra_cols`` and the quantized vector ``x`` for rows with a valid vector."""

        def quantize(element: Column) -> Column:
            scaled = element.cast("double") * self.scale
            in_range = F.abs(scaled) < float(GRID_LIMIT - abs(self.offset))
            return F.when(in_range, F.floor(scaled) + self.offset)

        vectors = df.select(*extra_cols, quoted_col(vector_col).alias("x"))
        quantized = with_columns_no_pushdown(vectors, x=F.transform("x", quantize))
        return quantized.where("size(x) > 0 AND NOT exists(x, cell -> cell IS NULL)")


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``count`` distinct quantized vectors with per-dimension ``sums``.

    ``axes`` holds the unit eigenvectors as columns, and ``variances`` their eigenvalues, descending.
    ``identity_error`` is the maximum absolute error of the whitened covariance against the identity.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component; 0 if the total variance is zero."""
        return self.variances / (self.total_variance or 1.0)

    def project(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized vectors; NaN for zero-variance components."""
        rounded_means, remainders = _split_integer_means(self.sums, self.count)
        centred = (points - rounded_means) - (remainders / self.count).astype(float)
        std_devs = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return centred @ self.axes / std_devs

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return each point's exact sum over dimensions of ``(count * x - sums) ** 2``."""
        rounded_means, remainders = _split_integer_means(self.sums, self.count)
        centred = points - rounded_means
        centred = _exact(
            centred, len(rounded_means) * max(self.count, int(np.abs(centred).max()))
        )
        squares = (centred * centred).sum(axis=1)
        cross_terms = centred @ remainders.astype(centred.dtype)
        scaled = self.count * (
            self.count * squares.astype(object) - 2 * cross_terms.astype(object)
        )
        return scaled + (remainders * remainders).sum()


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    n_components: int = COMPONENTS,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit a whitening model on deduplicated quantized vectors, so duplicates don't bias the result.

    Vectors are excluded if they are null or empty, contain an element that is null, non-finite or
    beyond ``GRID_LIMIT``, or differ from the most common length (ties go to the longer). There are
    at most as many components as dimensions, and none for an empty table. Repeated eigenvalues get
    arbitrary orthogonal axes; each axis is signed so that its largest-magnitude entry is positive.
    """
    distinct_points = checkpoint_and_cleanup(grid.points(df, vector_col).distinct())
    length_counts = distinct_points.groupBy(F.size("x").alias("length")).count()
    n_dims, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return _empty_model(grid)
    points = distinct_points.where(F.size("x") == n_dims)
    cells = points.selectExpr("posexplode(x) AS (cell, digits)", "0 AS place")
    sums = _sum_cells_exact(cells, n_dims)
    covariance = _compute_covariance(points, count, sums)

    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:n_components]
    axes = axes[:, ::-1][:, :n_components]
    variances = np.where(
        variances > variances[0] * n_dims * np.finfo(float).eps, variances, 0
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(variances))])
    model = WhiteningModel(
        grid, count, sums, axes, variances, float(covariance.trace())
    )
    return replace(model, identity_error=_whitening_error(points, model))


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(key_col, whitened, deviation)`` for rows with a valid vector of the fitted length.

    ``whitened`` has one element per component, null for zero-variance components. ``deviation`` is
    the exact squared distance from the mean times the squared count; null if it exceeds 38 digits.
    Rows are mapped independently, so duplicates and null keys are kept. Other columns are ignored.
    """
    points = model.grid.points(
        prepare_for_udf(df), vector_col, quoted_col(key_col).alias("key")
    )

    def whiten_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        matrix = _batch_to_matrix(batch)
        values = pa.array(model.project(matrix).ravel(), from_pandas=True)
        deviations = [
            value if value <= _MAX_DECIMAL else None
            for value in model.deviations(matrix)
        ]
        whitened = to_list_array(values, [len(model.variances)] * len(batch))
        yield {"key": batch["key"], "whitened": whitened, "deviation": deviations}

    schema = f"key {dict(points.dtypes)['key']}, whitened array<double>, deviation decimal(38, 0)"
    valid_points = points.where(F.size("x") == len(model.sums))
    return map_batches(valid_points, whiten_batch, schema).withColumnRenamed(
        "key", key_col
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model to a new directory, so later jobs can ``whiten`` into the same vector space."""
    shared_fields = (
        model.variances.tolist(),
        model.count,
        model.total_variance,
        model.identity_error,
    )
    rows = [
        (
            dimension,
            str(total),
            axes,
            *shared_fields,
            float(model.grid.scale),
            model.grid.offset,
        )
        for dimension, (total, axes) in enumerate(zip(model.sums, model.axes.tolist()))
    ]
    spark.createDataFrame(rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by ``save_whitening``, bit for bit. An empty model whitens no rows."""
    rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    if not rows:
        return _empty_model(QuantizationGrid())
    first_row = rows[0]
    return WhiteningModel(
        QuantizationGrid(first_row.scale, first_row.offset),
        first_row["count"],
        np.array([int(row.sum) for row in rows], object),
        np.array([row.axes for row in rows]),
        np.array(first_row.variances),
        first_row.total_variance,
        first_row.identity_error,
    )


def _empty_model(grid: QuantizationGrid) -> WhiteningModel:
    return WhiteningModel(
        grid, 0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0
    )


def _compute_covariance(points: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Compute the population covariance matrix using only sums of squares.

    Values are centred on the integer nearest their mean. The totals are then corrected for the
    fractional part of the mean, which is also exact.
    """
    n_dims = len(sums)
    rounded_means, remainders = _split_integer_means(sums, count)

    def sum_partition_squares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        totals = np.zeros(n_dims * (n_dims + 1) // 2, object)
        for batch in batches:
            totals += _upper_triangle_square_sums(
                _batch_to_matrix(batch) - rounded_means
            ).astype(object)
        for place in range(-(-totals.max().bit_length() // _DIGIT_BITS)):
            digits = ((totals >> place * _DIGIT_BITS) % 2**_DIGIT_BITS).astype(np.int64)
            cells = np.arange(len(totals))
            yield {"cell": cells, "place": np.full(len(cells), place), "digits": digits}

    row_idx, col_idx = np.triu_indices(n_dims)
    partial_sums = map_partitions(
        points, sum_partition_squares, "cell int, place int, digits long"
    )
    offsets = remainders[row_idx] + np.where(row_idx == col_idx, 0, remainders[col_idx])
    scaled = count * _sum_cells_exact(partial_sums, len(row_idx)) - offsets * offsets
    diagonal = scaled[row_idx == col_idx]
    doubled = np.where(
        row_idx == col_idx, 2 * scaled, scaled - diagonal[row_idx] - diagonal[col_idx]
    )
    covariance = np.empty((n_dims, n_dims))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = doubled / (
        2 * count * count
    )
    return covariance


def _upper_triangle_square_sums(centred: np.ndarray) -> np.ndarray:
    """Return the sums of squares of each column and pairwise column sum, in upper-triangle order."""
    centred = _exact(centred, 4 * len(centred) * int(np.abs(centred).max()))
    total = 0
    for start in range(0, len(centred), _BATCH_ROWS):
        columns = np.ascontiguousarray(centred[start : start + _BATCH_ROWS].T)
        square_sums = []
        for col_idx, column in enumerate(columns):
            pair_sums = column + columns[col_idx:]
            pair_sums[0] = column
            square_sums.append(np.square(pair_sums, out=pair_sums).sum(axis=1))
        total = total + np.concatenate(square_sums)
    return total


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """Cast ``values`` to Python integers if multiplying by ``factor`` could overflow int64."""
    return (
        values if int(np.abs(values).max()) * factor < 2**63 else values.astype(object)
    )


def _sum_cells_exact(partial_sums: DataFrame, n_cells: int) -> np.ndarray:
    """Collect each cell's total as a Python integer. The cell count depends only on dimensionality."""
    totals = np.zeros(n_cells, object)
    digit_sums = partial_sums.groupBy("cell", "place").agg(
        F.sum(F.col("digits").cast("decimal(38, 0)"))
    )
    for cell, place, digits in zip(*digit_sums.toArrow().to_pydict().values()):
        totals[cell] += int(digits) << place * _DIGIT_BITS
    return totals


def _whitening_error(points: DataFrame, model: WhiteningModel) -> float:
    """Return the whitened covariance's maximum error against the identity, over nonzero components."""
    rank = int(np.count_nonzero(model.variances))

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        moments = np.zeros((rank + 1, rank))
        for batch in batches:
            whitened = model.project(_batch_to_matrix(batch))[:, :rank]
            moments += np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])
        yield {"cell": np.arange(moments.size), "part": moments.ravel()}

    moment_sums = (
        map_partitions(points, sum_partition_moments, "cell int, part double")
        .groupBy("cell")
        .sum("part")
    )
    totals = [total for _, total in sorted(moment_sums.collect())]
    moments = np.reshape(totals, (rank + 1, rank)) / model.count
    covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
    return float(np.abs(covariance - np.eye(rank)).max(initial=0))


def _split_integer_means(sums: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the means rounded to the nearest integer, and the remainders of the sums."""
    rounded_means = (2 * sums + count) // (2 * count)
    return rounded_means.astype(np.int64), sums - count * rounded_means


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)
