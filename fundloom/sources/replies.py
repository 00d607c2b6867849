"""Parsers for landed vendor replies: JSON of the form ``{row label: {field: string or null}}``.

A reply is a time series (labels are dates), a snapshot (labels are codes) or a member list (labels
are row numbers). A body with any other structure is treated as unreadable and produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions import with_columns_no_pushdown, alias_columns
from fundloom.functions.strict_json import (
    STRING_OR_NULL,
    matches_json_pattern,
    object_pattern,
)
from fundloom.functions.text import parse_date, parse_number
from fundloom.operators.merge import keep_last_per_key

REPLY_SCHEMA = "map<string, map<string, string>>"
_REPLY_SHAPE = object_pattern(object_pattern(STRING_OR_NULL))

# The kinds of landed files that aren't vendor replies.
UPLOAD_KINDS = ("statement", "wide", "workbook", "retraction", "score_documents")


def text(field: str) -> Column:
    """Return a field of the current reply row as a raw string. The lookup is case-insensitive."""
    return F.expr(f"get(_texts, int(array_position(_fields, '{field.lower()}')) - 1)")


def number(field: str) -> Column:
    """Parse a field of the current reply row as a number."""
    return parse_number(text(field))


def day(field: str) -> Column:
    """Parse a field of the current reply row as a date."""
    return parse_date(text(field))


def parse_series_replies(
    files: DataFrame, kind: str, key: str, **columns: Column
) -> DataFrame:
    """Parse time series replies into ``(file_id, key, trade_date, *columns)``, keyed by subject."""
    rows = _explode_reply_rows(files.filter("subject IS NOT NULL"), kind)
    return (
        with_columns_no_pushdown(rows, trade_date=parse_date("row_label"))
        .filter("trade_date IS NOT NULL")
        .select(
            "file_id",
            F.col("subject").alias(key),
            "trade_date",
            *alias_columns(**columns),
        )
    )


def snapshot_rows(
    files: DataFrame, kind: str, key: str, **columns: Column
) -> DataFrame:
    """Parse replies with one row per code into ``(file_id, key, *columns)``."""
    return _explode_reply_rows(files, kind).select(
        "file_id", F.col("row_label").alias(key), *alias_columns(**columns)
    )


def parse_list_replies(files: DataFrame, kind: str, **columns: Column) -> DataFrame:
    """Parse member lists into ``(file_id, subject, business_date, *columns)``, dropping null entries."""
    rows = _explode_reply_rows(files, kind).select(
        "file_id", "subject", "business_date", *alias_columns(**columns)
    )
    return rows.dropna(subset=list(columns))


def keep_latest_by_file(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, keeping the entire row from the latest file, including its nulls."""
    return keep_last_per_key(df, keys, "file_id").drop("file_id")


def flatten_reply_cells(files: DataFrame) -> DataFrame:
    """Flatten readable replies to one row per field, adding the parsed label date and number."""
    rows = _explode_reply_rows(files).withColumn("label_date", parse_date("row_label"))
    return rows.selectExpr(
        "file_id",
        "kind",
        "row_label",
        "label_date",
        "inline(arrays_zip(_fields, _texts)) AS (field, text_value)",
    ).withColumn("number_value", parse_number("text_value"))


def find_unreadable_replies(files: DataFrame, *kinds: str) -> DataFrame:
    """Return truncated, error-page or otherwise malformed replies of ``kinds`` (default: all)."""
    unreadable_files = _filter_by_kinds(files, kinds).filter(
        ~matches_json_pattern("body", _REPLY_SHAPE)
    )
    return unreadable_files.selectExpr(
        "file_id", "kind", "subject", "'unreadable' AS reason"
    )


def _filter_by_kinds(files: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    kind = F.col("kind")
    return files.filter(kind.isin(*kinds) if kinds else ~kind.isin(*UPLOAD_KINDS))


def _explode_reply_rows(files: DataFrame, *kinds: str) -> DataFrame:
    reply = F.when(
        matches_json_pattern("body", _REPLY_SHAPE), F.from_json("body", REPLY_SCHEMA)
    )
    metadata_columns = ("file_id", "kind", "subject", "business_date")
    return (
        _filter_by_kinds(files, kinds)
        .select(*metadata_columns, F.explode(reply).alias("row_label", "_row"))
        .selectExpr(
            *metadata_columns,
            "row_label",
            "transform(map_keys(_row), field -> lower(field)) AS _fields",
            "map_values(_row) AS _texts",
        )
    )
