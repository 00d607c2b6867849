import random
import re
from collections import Counter

import pytest

from fundloom.llm import queries
from fundloom.llm.collocations import mine_collocations, rank_collocations
from fundloom.llm.phrase_counts import count_frequent_phrases
from tests.llm.support import run_named_query
from tests.support import assert_same_rows, make_df, collect_sorted_rows

LANG_TEXT_SCHEMA = "lang string, text string"


def reference_counts(rows) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for n in (1, 2, 3):
                counts.update(
                    (lang, words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return counts


def reference_collocations(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for subphrase in (words[:-1], words[1:])
        if 2 * count >= counts[lang, subphrase]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], []
        for k in range(1, len(words)):
            left_count = counts[lang, words[:k]]
            right_count = counts[lang, words[k:]]
            splits.append(
                (
                    10**6 * count * count // (left_count * right_count),
                    k,
                    left_count,
                    right_count,
                )
            )
        score, _, left_count, right_count = min(splits)
        scored.append(
            (lang, -score, -count, " ".join(words).encode(), left_count, right_count)
        )
    ranks, rows = Counter(), []
    for lang, score, count, phrase, left_count, right_count in sorted(scored):
        ranks[lang] += 1
        rows.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left_count,
                right_count,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in rows if row[1] <= top_k]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the"] * 6 + [
        "A",
        "a",
        "b\x01",
        "b",
        "É",
        "é",
        "\U0001f642",
        "￮",
        "x-y",
        "\xa0",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?!"]

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(num_words)
        ).strip(" ")

    rows = [
        (lang, make_text(150))
        for lang in ("en", "de", None, "und", "", "a b\nc")
        for _ in range(6)
    ]
    rows += [
        ("en", None),
        ("en", ""),
        ("fr", " .. "),
        ("en", make_text(40_000)),
        ("de", "ho " * 30),
    ]
    rows += [("en", "New York City. new york, Old Town")] * 12
    return rows + [("de", "end"), ("de", "x")] * 9


@pytest.mark.parametrize("fan_out", [2, 2048])
def test_counts_are_exact_regardless_of_merge_depth(fan_out, configure):
    configure("spark.sql.shuffle.partitions", "7")
    rows = [(lang or "", text or "") for lang, text in make_edge_case_rows()]
    actual = count_frequent_phrases(
        make_df(LANG_TEXT_SCHEMA, rows), 2, block_bytes=2_000, fan_out=fan_out
    ).collect()
    expected = [
        (*key, count) for key, count in reference_counts(rows).items() if count >= 2
    ]
    assert sorted(
        (lang, tuple(words), count) for lang, words, count in actual
    ) == sorted(expected)


@pytest.mark.parametrize(("ranges", "top"), [(1, 2000), (61, 2000), (9, 5)])
def test_edge_cases_match_brute_force_regardless_of_partitioning(
    ranges, top, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", str(ranges))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("fundloom.llm.collocations.RANGES_PER_MERGE", 8)
    rows = make_edge_case_rows()
    docs_df = make_df(
        f"{LANG_TEXT_SCHEMA}, count int, words int, score int, `range` int", rows
    )
    actual = collect_sorted_rows(mine_collocations(docs_df, min_count=3, top=top))
    assert actual == reference_collocations(reference_counts(rows), 3, top)


def test_drops_phrase_when_longer_phrase_covers_half_its_occurrences():
    rows = [("en", "a b c")] * 10 + [("en", "a b")] * 10 + [("en", "b c")] * 11
    assert collect_sorted_rows(mine_collocations(make_df(LANG_TEXT_SCHEMA, rows))) == [
        ("en", 1, "b c", 21, 31, 21, 72, 677_419),
        ("en", 2, "a b c", 10, 20, 21, 72, 238_095),
    ]


def test_scores_are_exact_beyond_64_bits():
    count = 3 * 10**14 + 1
    left_count = 9 * 10**14 + 7
    right_count = 10**15 + 3
    rows = [
        ("en", [], 10**17),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], count),
    ]
    counts_df = make_df("lang string, words array<string>, count long", rows)
    assert rank_collocations(counts_df).first().score == 10**6 * count * count // (
        left_count * right_count
    )


def test_physical_plan_has_no_joins():
    plan = (
        mine_collocations(make_df(LANG_TEXT_SCHEMA, make_edge_case_rows()))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Join" not in plan.toString()


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "too rare")]])
def test_returns_no_rows_without_frequent_phrases(rows):
    assert mine_collocations(make_df(LANG_TEXT_SCHEMA, rows)).isEmpty()


def test_top_collocations_match_reference_sql(spark, corpus_dir):
    actual = queries.top_collocations(spark, corpus_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_named_query("top_collocations", corpus_dir))
