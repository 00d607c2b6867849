import pytest

import corpus_pipeline
from fundloom.llm.batches import checkpoint_and_cleanup
from fundloom.llm.queries import read_corpus_table
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, write_corpus
from tests.support import make_df, collect_sorted_rows

CONFLICTING_COLUMNS = (
    "id",
    "row",
    "kept",
    "score",
    "n_words",
    "removed",
    "others",
    "size",
    "a.b",
    "c``d",
)


@pytest.fixture(scope="module")
def stages(spark, odd_dir):
    """Return the input (with duplicated rows and conflicting column names), then each stage's output."""
    docs_df = read_corpus_table(spark, odd_dir, "documents")
    stage_dfs = [
        docs_df.union(docs_df).selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_and_cleanup(stage(spark, stage_dfs[-1], odd_dir)))
    return stage_dfs


def get_dropped_docs(stages, stage_index: int) -> set:
    before, after = (
        dict(collect_sorted_rows(df, "doc_id", "text"))
        for df in stages[stage_index : stage_index + 2]
    )
    return {before[doc_id] for doc_id in before.keys() - after.keys()}


def test_all_stages_except_last_preserve_input_columns(stages):
    for stage_df in stages[1:-1]:
        assert stage_df.dtypes == stages[0].dtypes
        assert {row[5:] for row in collect_sorted_rows(stage_df)} == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_drops_documents_with_no_detected_language(stages):
    assert get_dropped_docs(stages, 0) >= {None, "", " \t\r\n\v\f", "12 34 !?"}
    assert all(len((text or "").split()) < 20 for text in get_dropped_docs(stages, 0))


def test_drops_short_repetitive_and_low_quality_documents(stages):
    texts = {text for (text,) in collect_sorted_rows(stages[1], "text")}
    low_quality_texts = {
        text
        for text in texts
        if len(text.split()) < 20 or "###" in text or "echo echo" in text
    }
    assert get_dropped_docs(stages, 1) == low_quality_texts


def test_deduplication_keeps_one_copy(stages):
    assert get_dropped_docs(stages, 2) == {
        generate_text(2, 300),
        generate_text(2, 300) + " tail",
    }
    texts = [text for (text,) in collect_sorted_rows(stages[3], "text")]
    assert len(texts) == len(set(texts)) and generate_text(2, 300) in texts


def test_removes_only_duplicated_passage(stages):
    changed_rows = collect_sorted_rows(stages[4].subtract(stages[3]), "text", "n_chars")
    expected = [
        f"{generate_text(3, 100)}\n{generate_text(4, 100)}",
        generate_text(5, 150),
    ]
    assert changed_rows == sorted(
        (text, len(text)) for text in expected
    ) and not get_dropped_docs(stages, 3)


def test_pipeline_packs_all_retained_documents(spark, odd_dir, stages):
    packed_df = corpus_pipeline.run(spark, odd_dir)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(stages[5])
    assert set(collect_sorted_rows(packed_df, "doc_id")) == set(
        collect_sorted_rows(stages[4], "doc_id")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    tables = {
        "documents": (DOCUMENT_SCHEMA, []),
        "labels": ("doc_id long, quality int", []),
    }
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)).isEmpty()


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    *[(3, generate_text(1, 50))] * 2,
    (4, generate_text(2, 20_000)),
    (None, generate_text(3, 50)),
]
EXPECTED_EDGE_CASE_IDS = [
    *[[None, 3, 3, 4]] * 2,
    [None, 1, 2, 3, 4],
    [None, 1, 2, 4],
    [None, 1, 2, 3, 3, 4],
]


@pytest.mark.parametrize(("number", "ids"), list(enumerate(EXPECTED_EDGE_CASE_IDS)))
def test_each_stage_handles_unlabeled_edge_cases_in_isolation(
    spark, tmp_path, number, ids
):
    data_dir = write_corpus(tmp_path, labels=("doc_id long, quality int", []))
    result_df = corpus_pipeline.STAGES[number][1](
        spark, make_df(DOCUMENT_SCHEMA, EDGE_CASE_DOCS), data_dir
    )
    if "text" in result_df.columns:
        assert collect_sorted_rows(result_df, "doc_id", "text") == [
            (doc_id, dict(EDGE_CASE_DOCS)[doc_id]) for doc_id in ids
        ]
    else:
        first_chunks_df = result_df.filter("piece = 0").selectExpr(
            "doc_id", "bin_id IS NULL"
        )
        assert collect_sorted_rows(first_chunks_df) == [
            (doc_id, doc_id in (1, 2)) for doc_id in ids
        ]
