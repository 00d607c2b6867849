"""DuckDB reference SQL that the tests compare the corpus query results against."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql``."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
