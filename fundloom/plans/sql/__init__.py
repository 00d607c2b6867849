"""Reference DuckDB queries for the plans' results, written for clarity rather than for scale.

A SQL file can read the input tables and reference any other file's result by name. ``parts`` holds
reusable subqueries; those that read ``argument`` are table macros, as in ``repaired_navs(loaded)``.
``read_number(x)`` and ``read_date(x)`` are macros that expand to the text parsing rules.
"""

from __future__ import annotations

import re
from pathlib import Path

_TEXT_RULES = {
    "read_number": r"""CASE
        WHEN regexp_full_match(argument, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(argument AS DOUBLE))
        THEN TRY_CAST(argument AS DOUBLE) END""",
    "read_date": r"""nullif(greatest(DATE '1900-01-01', coalesce(
        try_strptime(regexp_extract(argument, '^ *(\d{8})(\D|$)', 1), '%Y%m%d'),
        try_strptime(regexp_replace(regexp_extract(argument, '^ *(\d{4}\D\d\d?\D\d\d?)(\D|$)', 1),
            '\D', '-', 'g'), '%Y-%m-%d'))::DATE), DATE '1900-01-01')""",
}


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return each SQL file's complete statement by name, with its dependencies included as CTEs."""
    sql_files = [
        path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    ]
    templates = _TEXT_RULES | {
        path.stem: path.read_text(encoding="utf-8") for path in sql_files
    }

    def expand_macro(match: re.Match) -> str:
        return f"(\n{templates[match[1]].replace('argument', match[2])})"

    macro_pattern = re.compile(rf"\b({'|'.join(templates)})\(([^()]*)\)")
    queries = {
        path.stem: macro_pattern.sub(expand_macro, templates[path.stem])
        for path in sorted(sql_files)
    }

    def get_dependencies(name: str) -> list[str]:
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[name])
        return [
            dep
            for table in tables
            if table in queries
            for dep in (*get_dependencies(table), table)
        ]

    def build_statement(name: str) -> str:
        cte_names = dict.fromkeys([*get_dependencies(name), name])
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}
