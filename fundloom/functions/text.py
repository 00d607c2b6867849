"""Parse numbers, dates, CSV fields and codes from free text. Unparseable values become null."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, as_column
from fundloom.functions.dates import null_if_unknown_date
from fundloom.functions.numeric import finite_or_null

_DECIMAL = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"\A *+([+-]?{_DECIMAL}(?:[eE][+-]?\d++)?) *+\z"

# A compact or delimited date; the last alternative matches any other text with empty groups.
_DATE = r"(?s)\A(?: *+(\d{4})(?:(\d\d)(\d\d)|\D(\d\d?)\D(\d\d?))(?!\d).*|.*)"

# A comma and the field after it. A quoted part runs to its closing quote or the end of the line.
_CSV_CELL = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_PART = r'\A"((?:[^"]++|"")*+)"?'


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent; null for ``--``, ``NaN`` or ``1.02d``."""
    return finite_or_null(F.regexp_extract(text, _NUMBER, 1).try_cast("double"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date written as ``20240105`` or as year, month and day with non-digit delimiters.

    Each delimiter must be a single character. Trailing text, such as a time, is ignored. Invalid
    dates and unknown-date sentinels become null.
    """
    return null_if_unknown_date(
        F.regexp_replace(text, _DATE, "$1-$2$4-$3$5").try_cast("date")
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings, stripping any leading byte order mark."""
    return F.split(F.regexp_replace(text, "\\A\ufeff", ""), r"\r?\n")


def split_csv_line(line: ColumnOrName) -> Column:
    """Split one CSV line into a variable-length array of unquoted fields."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1)
    return F.transform(
        fields,
        lambda field: F.when(field.startswith('"'), _unquote(field)).otherwise(field),
    )


def _unquote(field: Column) -> Column:
    return F.replace(
        F.regexp_replace(field, _QUOTED_PART, "$1"), F.lit('""'), F.lit('"')
    )


def contains_term(text: ColumnOrName, term: str) -> Column:
    """Check whether a value contains ``term`` as a literal substring, ignoring ASCII case."""

    def ascii_lower(value: Column) -> Column:
        return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)

    return ascii_lower(as_column(text).cast("string")).contains(
        ascii_lower(F.lit(term))
    )


def extract_product_root(code: ColumnOrName) -> Column:
    """Extract the product root of a futures contract code: the prefix before the first digit."""
    return F.regexp_extract(code, r"\A\D*", 0)


def extract_leading_number(text: ColumnOrName) -> Column:
    """Extract the unsigned number at the start of the text, such as 0.2 in ``0.2 points``."""
    return finite_or_null(
        F.regexp_extract(text, rf"\A *+({_DECIMAL})", 1).try_cast("double")
    )


def translate(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up a code's label in a small static mapping; null for unmapped codes."""
    lookup_map = F.create_map(
        *[F.lit(text) for pair in labels.items() for text in pair]
    )
    return F.try_element_at(lookup_map, code)
