"""Jobs that import user-uploaded NAV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.merge import keep_last_per_key
from fundloom.operators.navs import (
    NAV_COLUMNS,
    NAV_KEY,
    UPLOADED,
    compute_upload_changes,
    with_replaced_flag,
)
from fundloom.plans import steps
from fundloom.sources import uploads
from fundloom.sources.warehouse import Warehouse


def statement_line_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every line of the uploaded statements, and quarantine the invalid ones."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    return steps.validate_statement_lines(store, store.read("landed_files")).drop(
        "mode", "line"
    )


def nav_statement_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the uploaded statements in arrival order, and return the full NAV table.

    Depending on its write mode, a file upserts its rows, overwrites the date range it spans, or
    overwrites its fund's entire history. All deletes and inserts are applied in a single write.
    The imported funds' statistics are then refreshed.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    _import_statements(store)
    return store.read("fund_navs").select(*NAV_COLUMNS)


def upload_stats_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the uploaded statements, and return the refreshed statistics of their funds."""
    return _import_statements(Warehouse(spark, data_dir, warehouse_dir))


def wide_nav_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot wide files (one column per fund) into the staging table, and return that table."""
    store = Warehouse(spark, data_dir, warehouse_dir)
    files = store.read("landed_files")
    store.merge("rejected_files", uploads.get_rejected_wide_files(files))
    incoming = uploads.parse_wide_navs(files)
    delete_ranges = uploads.get_wide_delete_ranges(files)
    changes = compute_upload_changes(
        store.read("staged_navs"), incoming, delete_ranges, "line_no", "column_no"
    )
    store.merge("staged_navs", changes, delete_if="is_cleared")
    return store.read("staged_navs")


def workbook_nav_import(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    skip_rows: int = uploads.SHEET_HEADER_ROWS,
) -> DataFrame:
    """Upsert workbook NAVs, mapping each sheet to the fund of the tranche it is named after.

    Returns the upserted rows, with a ``replaced`` flag on those that overwrote a stored row.
    """
    store = Warehouse(spark, data_dir, warehouse_dir)
    valid_rows = steps.quarantine_invalid_workbooks(
        store, store.read("landed_files"), skip_rows
    )
    tagged_rows = valid_rows.withColumn("source_mark", F.lit(UPLOADED))
    latest_navs = keep_last_per_key(
        tagged_rows, NAV_KEY, "file_id", "sheet", "row_no"
    ).select(*NAV_COLUMNS)
    upserted = store.merge(
        "fund_navs",
        with_replaced_flag(latest_navs, store.read_around("fund_navs", valid_rows)),
    )
    steps.refresh_statistics(store, upserted)
    return upserted.select(*NAV_COLUMNS, "replaced")


def _import_statements(store: Warehouse) -> DataFrame:
    incoming = steps.quarantine_invalid_statements(store, store.read("landed_files"))
    delete_ranges = uploads.get_statement_delete_ranges(incoming)
    changes = compute_upload_changes(
        store.read_series("fund_navs", delete_ranges), incoming, delete_ranges
    )
    tagged_changes = changes.withColumn("source_mark", F.lit(UPLOADED))
    store.merge("fund_navs", tagged_changes, delete_if="is_cleared")
    return steps.refresh_statistics(store, incoming)
