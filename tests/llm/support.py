"""Small synthetic corpora and reference implementations of the operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundloom.llm.sql import load_sql
from tests.support import make_arrow_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"
LETTERS_BY_LANG = {"aa": "etaoinsh", "bb": "kzuüpfgm", "cc": "éèqxylvd"}


def generate_words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(LETTERS_BY_LANG[lang], k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def make_edge_case_documents() -> list[tuple]:
    """Return documents in three synthetic languages, plus nulls, blanks, duplicates and a long text."""
    langs = [*LETTERS_BY_LANG] * 20
    regular_docs = [
        (generate_text(100 + n, 40 + 3 * n, lang), lang) for n, lang in enumerate(langs)
    ]
    shared_passage = generate_text(1, 60)
    edge_case_texts = [
        None,
        "",
        " \t\r\n\v\f",
        "12 34 !?",
        "ONE one word only \x1c ÉÈ",
        *["short copy"] * 2,
        *[generate_text(2, 300)] * 3,
        generate_text(2, 300) + " tail",
        f"{generate_text(3, 100)}\n{shared_passage}\n\n{generate_text(4, 100)}",
        f"{shared_passage.replace(' ', '\t')} {generate_text(5, 150)}",
        "echo " * 80,
        "a line\n \n \na line\na line \r\nlast",
        *["### ".join(generate_words(seed, 50)) for seed in range(6, 18)],
        generate_text(20, 30_000),
    ]
    rows = [
        *regular_docs,
        *((text, "aa") for text in edge_case_texts),
        (generate_text(21, 50), None),
    ]
    return [
        (n - 3, text, lang, None, len(text or ""))
        for n, (text, lang) in enumerate(rows)
    ]


def write_corpus(output_dir: Path, **tables: tuple[str, list]) -> str:
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def run_named_query(name: str, data_dir: str, **views: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for view_name, table in views.items():
            connection.register(view_name, table)
        return connection.sql(load_sql(name)).to_arrow_table()


def compute_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (id, smallest id in its component, degree) for each node, sorted by id."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (node, min(component), degrees[node]) for node, component in components.items()
    )
