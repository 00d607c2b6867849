"""Parsers for exported style score documents: JSON Lines with UTC epoch timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions import with_columns_no_pushdown
from fundloom.functions.dates import epoch_millis_to_local_time, in_date_range
from fundloom.functions.strict_json import (
    json_integer,
    json_number,
    json_string,
    parse_strict_json,
)
from fundloom.functions.text import split_lines
from fundloom.operators.merge import keep_last_per_key
from fundloom.settings import MARKET_ZONE

SCORE_SCHEMA = """struct<CODE variant, INDUSTRY variant, DATETIME variant,
    MOMENTUM variant, REVERSAL variant, SIZE variant>"""

_WELL_FORMED_CONDITION = "sec_id IS NOT NULL AND local_time IS NOT NULL"


def parse_score_lines(files: DataFrame, time_zone: str = MARKET_ZONE) -> DataFrame:
    """Parse every non-blank line into typed columns. Fields of the wrong JSON type become null."""
    lines = (
        files.filter("kind = 'score_documents'")
        .select("file_id", F.posexplode(split_lines("body")).alias("_index", "line"))
        .filter("trim(line) != ''")
        .selectExpr("file_id", "_index + 1 AS line_no", "line")
    )
    return with_columns_no_pushdown(
        lines.withColumn("document", parse_strict_json("line", SCORE_SCHEMA)),
        sec_id=json_string("document.CODE"),
        local_time=epoch_millis_to_local_time(
            json_integer("document.DATETIME"), time_zone
        ),
        industry=json_string("document.INDUSTRY"),
        momentum=json_number("document.MOMENTUM"),
        reversal=json_number("document.REVERSAL"),
        size=json_number("document.SIZE"),
    ).drop("document")


def get_malformed_score_lines(lines: DataFrame) -> DataFrame:
    """Return the ``parse_score_lines`` rows that are invalid JSON or lack a code or timestamp."""
    malformed_lines = lines.filter(f"NOT ({_WELL_FORMED_CONDITION})")
    return malformed_lines.selectExpr(
        "file_id", "line_no", "'malformed' AS reason", "line"
    )


def get_latest_scores_between(
    lines: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the last document received per stock and business day in an inclusive date range."""
    scores_in_range = (
        lines.filter(_WELL_FORMED_CONDITION)
        .drop("line")
        .withColumn("trade_date", F.col("local_time").cast("date"))
        .filter(in_date_range("trade_date", start, end))
    )
    latest_scores = keep_last_per_key(
        scores_in_range, ["sec_id", "trade_date"], "file_id", "line_no"
    )
    return latest_scores.drop("file_id", "line_no").withColumn(
        "local_time", F.expr("string(local_time)")
    )
