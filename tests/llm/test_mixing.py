import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundloom.llm import queries
from fundloom.llm.draws import hypergeometric_quantile, permute_index
from fundloom.llm.mixing import mix_sources, split_quotas
from tests.support import make_df, physical_plan, record_writes, collect_sorted_rows

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"
SMALL_SHARD_OPTIONS = {"block_words": 7, "blocks_per_shard": 10}


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows) -> tuple[Counter, dict]:
    """Allocate words by source weight, redistributing the excess until no source exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped = {}
    while True:
        uncapped = weights.keys() - capped.keys()
        scale = Fraction(
            sizes.total() - sum(capped.values()), sum(map(weights.get, uncapped))
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return sizes, capped | {name: scale * weights[name] for name in uncapped}
        capped |= over_cap


def make_edge_case_rows() -> list[tuple]:
    rows = [(n, "w " * (n % 23), "hot") for n in range(120)]
    rows += [
        (200, "x\ty\nz\x1c", "Z"),
        (201, None, "empty"),
        (202, "", "é"),
        (203, "a b", None),
    ]
    rows += [(204, "same " * 9, "")] * 3
    return [*rows, (205, "long " * 900, "\U0001f642"), (206, "q", "￮")]


def assert_meets_targets(actual, rows):
    sizes, targets = reference_targets(rows)
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sampled_words = Counter()
    assert [row[:2] for row in actual] == sorted(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for doc_id, size, source_size, target, n_sampled in actual:
        assert source_size == sizes[source_by_id[doc_id]] and 0 <= n_sampled <= 3 * size
        assert target == pytest.approx(float(targets[source_by_id[doc_id]]), rel=1e-12)
        sampled_words[source_by_id[doc_id]] += n_sampled
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_corpus_mix_meets_targets_and_is_deterministic(spark, corpus_dir):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    actual = collect_sorted_rows(queries.mixed_documents(spark, corpus_dir))
    assert_meets_targets(actual, collect_sorted_rows(docs, "doc_id", "text", "source"))
    assert actual == collect_sorted_rows(
        mix_sources(docs.repartition(5), (1, 2, 3)).per_document()
    )


def test_mixes_edge_case_rows_into_disjoint_blocks_without_python_udfs(
    configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("fundloom.operators.skew.ROWS_PER_SLICE", 8)
    written_dfs = record_writes(monkeypatch)
    rows = make_edge_case_rows()
    mix = mix_sources(
        make_df(f"{SOURCE_TEXT_SCHEMA}, size int, target int, row int", rows),
        (1, 2, 3),
        **SMALL_SHARD_OPTIONS,
    )
    assert_meets_targets(collect_sorted_rows(mix.per_document()), rows)
    for df in (*written_dfs, mix.per_document()):
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
        )

    slot_counts = Counter()
    word_counts = Counter()
    blocks_by_shard = defaultdict(set)
    for chunk in mix.pieces.collect():
        blocks_by_shard[chunk.shard].add(chunk.position)
        for n in range(chunk.n_words):
            slot_counts[chunk.shard, chunk.position, chunk.offset + n] += 1
            word_counts[chunk.row, chunk.epoch, chunk.first_word + n] += 1
    assert set(slot_counts.values()) == set(word_counts.values()) == {1}
    assert max(offset for *_, offset in slot_counts) == 6 and len(blocks_by_shard) > 16
    assert all(
        positions in (set(range(9)), set(range(10)))
        for positions in blocks_by_shard.values()
    )


def test_supports_named_weights_share_and_null_keys():
    rows = [(None, "w " * 100, "a"), (2, "w " * 100, None), (3, "w " * 100, "unnamed")]
    mix = mix_sources(
        make_df(SOURCE_TEXT_SCHEMA, rows),
        {"a": 4, None: 1},
        share=0.5,
        **SMALL_SHARD_OPTIONS,
    )
    assert collect_sorted_rows(mix.per_document(), "doc_id", "taken") == [
        (None, 120),
        (2, 30),
        (3, 0),
    ]
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_df(SOURCE_TEXT_SCHEMA, rows), [-1])


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_input_without_words_yields_zero_counts(rows):
    mix = mix_sources(make_df(SOURCE_TEXT_SCHEMA, rows), (1, 2, 3))
    assert collect_sorted_rows(mix.per_document()) == [
        (doc_id, 0, 0, 0, 0) for doc_id, *_ in rows
    ]


def test_split_quotas_matches_global_shuffle_distribution():
    quotas = [12_000, 6_000, 1_990, 10]
    quotas_df = make_df("source_no int, quota long", list(enumerate(quotas)))
    splits = split_quotas(quotas_df, 20).orderBy("source_no", "shard").toPandas()
    assert set(splits.groupby("shard")["count"].sum()) == {20}
    for source_no, group in splits.groupby("source_no"):
        assert [*group["first"], quotas[source_no]] == [0, *accumulate(group["count"])]
    counts = (
        splits.pivot(index="shard", columns="source_no", values="count")
        .fillna(0)
        .to_numpy()
    )
    proportions = np.array(quotas) / sum(quotas)
    expected_cov = 20 * (np.diag(proportions) - np.outer(proportions, proportions))
    np.testing.assert_allclose(np.cov(counts.T), expected_cov, rtol=0.15, atol=0.2)


@pytest.mark.parametrize(
    ("marked", "total", "drawn"), [(5, 12, 9), (0, 4, 2), (4, 4, 4), (900, 4000, 2000)]
)
def test_hypergeometric_quantile_matches_exact_cdf(marked, total, drawn):
    probs = [(n + 0.37) / 200 for n in range(200)]
    outcome_counts = [
        math.comb(marked, k) * math.comb(total - marked, drawn - k)
        for k in range(drawn + 1)
    ]
    cdf = [
        cumulative / math.comb(total, drawn)
        for cumulative in accumulate(outcome_counts)
    ]
    param_cols = [F.lit(value).cast("long") for value in (marked, total, drawn)]
    df = make_df("chance double", [(prob,) for prob in probs])
    actual = collect_sorted_rows(
        df.select("chance", hypergeometric_quantile(*param_cols, F.col("chance")))
    )
    assert [count for _, count in actual] == list(
        np.searchsorted(cdf, probs, side="right")
    )


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_different_keys_yield_uncorrelated_permutations(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 2:
        assert np.abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.1


def test_shard_files_contain_original_words_in_read_order(
    configure, monkeypatch, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("fundloom.operators.skew.ROWS_PER_SLICE", 2)
    rows = [
        (1, "".join(f" é{n}\t\n" for n in range(300))),
        (2, None),
        (3, " \v"),
        (4, "x\xa0 "),
    ]
    rows += [(5, "a b"), (5, "c d"), *[(None, "one\r\n\r\ntwo  three\f")] * 9]
    docs = make_df(SOURCE_TEXT_SCHEMA, rows).withColumns(
        {"digest": F.lit(0), "row": F.lit(0)}
    )
    mix = mix_sources(docs, [1], share=2, **SMALL_SHARD_OPTIONS)
    written_dfs = record_writes(monkeypatch)
    mix.write_shards(str(tmp_path / "mix"))
    assert not re.search(
        "Python|Pandas|InArrow", "".join(map(physical_plan, written_dfs))
    )

    chunks_by_doc_epoch = defaultdict(list)
    for shard_dir in (tmp_path / "mix").glob("shard=*"):
        (path,) = shard_dir.glob("*.parquet")
        chunks = pq.read_table(path).to_pylist()
        assert chunks == sorted(
            chunks, key=lambda chunk: (chunk["position"], chunk["offset"])
        )
        for chunk in chunks:
            key, text = chunk["doc_id"], chunk["text"]
            assert count_words(text) == chunk["n_words"] and text == text.strip(
                " \t\n\v\f\r"
            )
            assert any(text in full_text for doc_id, full_text in rows if doc_id == key)
            chunks_by_doc_epoch[key, chunk["row"], chunk["epoch"]].append(
                (chunk["first_word"], text)
            )

    def split_words(text: str) -> tuple[bytes, ...]:
        return tuple(text.encode().split())

    reconstructed = Counter(
        (key, split_words(" ".join(text for _, text in sorted(doc_chunks))))
        for (key, _, _), doc_chunks in chunks_by_doc_epoch.items()
    )
    assert reconstructed == Counter(
        (key, split_words(text)) for key, text in rows * 2 if count_words(text)
    )


def test_empty_mix_returns_no_texts():
    assert mix_sources(make_df(SOURCE_TEXT_SCHEMA, []), [1]).texts().isEmpty()
