import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundloom.llm import window_counts
from fundloom.llm.lm_scoring import score_documents
from fundloom.llm.substring_dedup import remove_repeated_passages
from fundloom.llm.window_counts import PackedBlocks, WindowHashCounts
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import make_df, collect_sorted_rows

PASSAGE = generate_text(0, 40)


def test_tree_aggregation_limits_skew_from_passage_in_every_block(monkeypatch):
    max_group_sizes = []
    map_groups = window_counts.map_groups

    def map_groups_spy(df, keys, *args):
        max_group_sizes.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return map_groups(df, keys, *args)

    monkeypatch.setattr(window_counts, "map_groups", map_groups_spy)
    docs = make_df(TEXT_SCHEMA, [(n, f"{PASSAGE} own{n}") for n in range(120)])
    deduplicated_df = remove_repeated_passages(docs, block_bytes=50, fan_out=2)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (n, f"own{n}") for n in range(120)
    ]
    assert len(max_group_sizes) > 2 and max(max_group_sizes) < 30


def test_tree_aggregation_preserves_scores():
    texts = [None, "", *(f"{generate_text(n % 17, n)} {PASSAGE}" for n in range(50))]
    docs = make_df(TEXT_SCHEMA, list(enumerate(texts)))

    def compute_scores(**options):
        return collect_sorted_rows(
            score_documents(docs, F.expr("doc_id % 3 > 0"), order=2, **options)
        )

    assert compute_scores(block_bytes=900, fan_out=4) == compute_scores()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tree_aggregation_handles_input_without_words(rows):
    deduplicated_df = remove_repeated_passages(make_df(TEXT_SCHEMA, rows), fan_out=4)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows


def test_aggregated_counts_can_exceed_32_bits():
    hash_counts = WindowHashCounts(np.array([7, 9, 7]), np.array([5, 2, 5]).take)
    requests = hash_counts.requests(pa.scalar(0), np.array([2**31, 1, 2**31]), span=4)
    assert requests["target"].tolist() == [0, 1] and requests["counts"].to_pylist() == [
        [1],
        [2**32],
    ]


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError):
        PackedBlocks.pack(make_df(TEXT_SCHEMA, []), "text", fan_out=1)
