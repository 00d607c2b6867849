"""Parsers for uploaded NAV files: statements, wide tables and exported workbooks.

Each line is parsed independently, so a malformed line doesn't affect the others. Files are split
into lines and cells on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions import with_columns_no_pushdown
from fundloom.functions.strict_json import (
    STRING_OR_NULL,
    array_pattern,
    matches_json_pattern,
    object_pattern,
)
from fundloom.functions.text import (
    split_csv_line,
    parse_date,
    parse_number,
    split_lines,
)

WORKBOOK_SCHEMA = "map<string, array<array<string>>>"
_WORKBOOK_SHAPE = object_pattern(array_pattern(array_pattern(STRING_OR_NULL)))

# A sheet starts with a banner row and a header row.
SHEET_HEADER_ROWS = 2

# Write modes that an upload can specify. The default is CLEAR_RANGE.
UPSERT = "replace_insert"
CLEAR_RANGE = "delete_insert"
CLEAR_FUND = "remove_insert"
WRITE_MODES_BY_KIND = {
    "statement": (UPSERT, CLEAR_RANGE, CLEAR_FUND),
    "wide": (UPSERT, CLEAR_RANGE),
}

# Parsers for the leading cells of a statement line, in order. Any remaining cells are notes.
STATEMENT_COLUMN_PARSERS = {
    "nav_date": parse_date,
    "nav": parse_number,
    "nav_acc": parse_number,
}


def _filter_uploads(files: DataFrame, kind: str) -> DataFrame:
    """Filter files by kind and add their write ``mode``, which is null if it is unsupported."""
    mode = F.coalesce("write_mode", F.lit(CLEAR_RANGE))
    supported_mode = F.when(mode.isin(*WRITE_MODES_BY_KIND[kind]), mode)
    return files.filter(F.col("kind") == kind).withColumn("mode", supported_mode)


def _extract_data_lines(files: DataFrame, *columns: str) -> DataFrame:
    """Return the non-blank lines after the header, numbered with the header as line 1."""
    return (
        files.select(
            *columns, F.posexplode(split_lines("body")).alias("_index", "line")
        )
        .filter("_index > 0 AND trim(line) != ''")
        .selectExpr(*columns, "_index + 1 AS line_no", "line")
        .withColumn("cells", split_csv_line("line"))
    )


def _parse_nav_rows(df: DataFrame) -> DataFrame:
    """Parse the statement columns from ``cells`` and add a rejection ``reason`` to invalid rows."""
    parsed_columns = {
        name: parse(F.get("cells", position))
        for position, (name, parse) in enumerate(STATEMENT_COLUMN_PARSERS.items())
    }
    reason_sql = (
        "CASE WHEN nav_date IS NULL THEN 'bad_date' WHEN nav IS NULL THEN 'no_nav' END"
    )
    return with_columns_no_pushdown(df, **parsed_columns).withColumns(
        {"nav_acc": F.coalesce("nav_acc", "nav"), "reason": F.expr(reason_sql)}
    )


def _build_rejected_files(files: DataFrame, reason_sql: str) -> DataFrame:
    """Build ``rejected_files`` rows for the files where ``reason_sql`` evaluates to non-null."""
    files_with_reason = files.selectExpr(
        "file_id", "kind", "subject", f"{reason_sql} AS reason"
    )
    return files_with_reason.dropna(subset="reason")


def parse_statement_lines(files: DataFrame) -> DataFrame:
    """Parse every statement data line and add its validation status as ``verdict``.

    The verdict is ``bad_date``, ``no_nav``, ``superseded`` (by a later line of the same file and
    date) or ``ok``. Only lines that aren't ``ok`` keep their raw text in ``line``.
    """
    statements = _filter_uploads(files, "statement").withColumnRenamed(
        "subject", "fund_id"
    )
    lines = _parse_nav_rows(
        _extract_data_lines(statements, "file_id", "fund_id", "mode")
    )
    last_valid_line_no = F.expr("max(if(reason IS NULL, line_no, NULL))").over(
        Window.partitionBy("file_id", "nav_date")
    )
    verdict_sql = "coalesce(reason, if(line_no < _last_valid, 'superseded', 'ok'))"
    return lines.withColumn("_last_valid", last_valid_line_no).selectExpr(
        "file_id",
        "line_no",
        "fund_id",
        *STATEMENT_COLUMN_PARSERS,
        f"{verdict_sql} AS verdict",
        "mode",
        f"if({verdict_sql} = 'ok', NULL, line) AS line",
    )


def get_rejected_statement_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected ``parse_statement_lines`` rows in the ``rejected_lines`` schema."""
    return lines.filter("verdict != 'ok'").selectExpr(
        "file_id", "line_no", "verdict AS reason", "line"
    )


def get_rejected_statements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the statement files that are rejected entirely, with the reason."""
    usable_files = (
        lines.filter("verdict = 'ok'")
        .selectExpr("file_id", "true AS usable")
        .distinct()
    )
    return _build_rejected_files(
        _filter_uploads(files, "statement").join(usable_files, "file_id", "left"),
        """CASE WHEN subject IS NULL THEN 'no_subject' WHEN mode IS NULL THEN 'unknown_mode'
        WHEN usable IS NULL THEN 'no_valid_line' END""",
    )


def get_statement_navs(lines: DataFrame) -> DataFrame:
    """Return the valid ``parse_statement_lines`` rows of files with a fund and a supported mode."""
    return lines.filter("verdict = 'ok' AND fund_id IS NOT NULL AND mode IS NOT NULL")


def get_statement_delete_ranges(navs: DataFrame) -> DataFrame:
    """Return the date range that each file in ``get_statement_navs`` deletes before inserting.

    Null bounds mean the fund's entire history.
    """
    range_date_sql = f"if(mode = '{CLEAR_RANGE}', nav_date, NULL)"
    return (
        navs.filter(F.col("mode") != UPSERT)
        .groupBy("file_id", "fund_id")
        .agg(
            F.expr(f"min({range_date_sql}) AS date_from"),
            F.expr(f"max({range_date_sql}) AS date_to"),
        )
    )


def _parse_wide_headers(files: DataFrame) -> DataFrame:
    """Add ``funds`` to wide files: the header code of each column after the first, null if blank."""
    header = split_csv_line(F.get(split_lines("body"), 0))
    codes = F.transform(header, lambda cell: F.nullif(F.trim(cell), F.lit("")))
    return with_columns_no_pushdown(
        _filter_uploads(files, "wide"), funds=_drop_first_cell(codes)
    )


def _drop_first_cell(cells: Column) -> Column:
    return F.filter(cells, lambda _, position: position > 0)


def parse_wide_navs(files: DataFrame) -> DataFrame:
    """Unpivot wide files to one row per numeric cell, with its source file, line and column."""
    lines = _extract_data_lines(
        _parse_wide_headers(files).filter("mode IS NOT NULL"), "file_id", "funds"
    )
    fund_cell_pairs = F.arrays_zip(
        "funds", _drop_first_cell(F.col("cells")).alias("text")
    )
    id_columns = ("file_id", "line_no", "nav_date")
    cells = (
        with_columns_no_pushdown(lines, nav_date=parse_date(F.get("cells", 0)))
        .filter("nav_date IS NOT NULL")
        .select(*id_columns, F.posexplode(fund_cell_pairs).alias("column_no", "cell"))
    )
    return (
        with_columns_no_pushdown(cells, nav=parse_number("cell.text"))
        .selectExpr(
            *id_columns, "column_no", "cell.funds AS fund_id", "nav", "nav AS nav_acc"
        )
        .dropna()
    )


def get_wide_delete_ranges(files: DataFrame) -> DataFrame:
    """Return an unbounded delete range for each header fund of the delete-then-insert wide files."""
    return (
        _parse_wide_headers(files)
        .filter(F.col("mode") == CLEAR_RANGE)
        .selectExpr(
            "file_id",
            "explode(array_compact(funds)) AS fund_id",
            "date(NULL) AS date_from",
            "date(NULL) AS date_to",
        )
    )


def get_rejected_wide_files(files: DataFrame) -> DataFrame:
    """Return the wide files that are rejected entirely, with the reason."""
    return _build_rejected_files(
        _parse_wide_headers(files),
        """CASE WHEN mode IS NULL THEN 'unknown_mode'
        WHEN size(array_compact(funds)) = 0 THEN 'no_fund_column' END""",
    )


def parse_sheet_rows(
    files: DataFrame, sheet_mapping: DataFrame, skip_rows: int = SHEET_HEADER_ROWS
) -> DataFrame:
    """Parse workbook rows and map them to funds using ``sheet_mapping (sheet, fund_id)``.

    Unmapped sheets are ignored. ``reason`` holds the rejection reason and is null for valid rows.
    """
    workbook = F.when(
        matches_json_pattern("body", _WORKBOOK_SHAPE),
        F.from_json("body", WORKBOOK_SCHEMA),
    )
    rows = (
        files.filter("kind = 'workbook'")
        .select("file_id", F.explode(workbook).alias("sheet", "_rows"))
        .join(sheet_mapping, "sheet")
        .selectExpr(
            "file_id", "sheet", "fund_id", "posexplode(_rows) AS (_index, cells)"
        )
        .filter(f"_index >= {skip_rows}")
        .selectExpr("file_id", "sheet", "fund_id", "_index + 1 AS row_no", "cells")
    )
    return _parse_nav_rows(rows)


def get_malformed_workbooks(files: DataFrame) -> DataFrame:
    """Return the workbooks whose body isn't a JSON object mapping sheets to rows of strings."""
    workbooks = files.filter("kind = 'workbook'")
    return _build_rejected_files(
        workbooks.filter(~matches_json_pattern("body", _WORKBOOK_SHAPE)), "'unreadable'"
    )
