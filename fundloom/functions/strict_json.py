"""Strict JSON parsing and type validation.

``from_json`` alone is too permissive for raw input files: it coerces numbers and objects to strings
and ignores trailing content after the first value. String-only files are therefore validated
against a structural regex first, and mixed-type documents are parsed with ``variant`` leaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.functions import ColumnOrName, as_column
from fundloom.functions.numeric import finite_or_null

# All quantifiers are possessive, so matching is linear and won't overflow the stack on long files.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
STRING_OR_NULL = rf"(?:{_STRING}|null)"

_END_SENTINEL = "end of text"


def array_pattern(element: str) -> str:
    """Build a regex for a JSON array whose elements match ``element``."""
    return _container_pattern(r"\[", element, r"\]")


def object_pattern(value: str) -> str:
    """Build a regex for a JSON object whose values match ``value``."""
    return _container_pattern(
        r"\{", rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}{value}", r"\}"
    )


def _container_pattern(opening: str, item: str, closing: str) -> str:
    separator = rf"(?:,{_WHITESPACE}(?!{closing})|(?={closing}))"
    return rf"{opening}{_WHITESPACE}(?:{item}{_WHITESPACE}{separator})*+{closing}"


def matches_json_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text is exactly one JSON value matching a pattern from this module."""
    return as_column(text).rlike(rf"\A{_WHITESPACE}{pattern}{_WHITESPACE}\z")


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse the text with ``schema``, returning null unless it is exactly one JSON value.

    Fields that don't match their declared container type are null. Declare the leaves as
    ``variant`` and read them with ``json_string``, ``json_number`` or ``json_integer``.
    """
    # The sentinel is the second element only if the first value has no trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", schema))


def json_string(variant: ColumnOrName) -> Column:
    """Extract a string from a variant; null for any other JSON type."""
    return _cast_if_type_matches(variant, "^STRING", "string")


def json_number(variant: ColumnOrName) -> Column:
    """Extract a finite number from a variant; null for any other JSON type."""
    return finite_or_null(
        _cast_if_type_matches(variant, "^(BIGINT|DECIMAL|DOUBLE)", "double")
    )


def json_integer(variant: ColumnOrName) -> Column:
    """Extract an integer from a variant; null for fractional numbers and other JSON types."""
    return _cast_if_type_matches(variant, "^BIGINT", "bigint")


def _cast_if_type_matches(
    variant: ColumnOrName, type_pattern: str, target_type: str
) -> Column:
    variant = as_column(variant)
    return F.when(
        F.schema_of_variant(variant).rlike(type_pattern), variant.try_cast(target_type)
    )
