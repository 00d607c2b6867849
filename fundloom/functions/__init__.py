"""Column expressions. All use only built-in Spark functions and are safe in ANSI mode."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**exprs: ColumnOrName) -> list[Column]:
    """Alias each Column or SQL expression with its keyword argument name."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def optional_isin(value: ColumnOrName, allowed_values: Collection | None) -> Column:
    """Check whether the value is in ``allowed_values``; always true if that is ``None``."""
    return (
        F.lit(True)
        if allowed_values is None
        else as_column(value).isin(*allowed_values)
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that downstream filters don't recompute them.

    Predicate pushdown inlines a column's expression into each filter. Filters on generator output
    can't be pushed down, so a single-row generator is used as an optimization barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
