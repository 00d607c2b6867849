import random
from itertools import combinations

import pytest

from fundloom.llm import jaccard_join, queries
from fundloom.llm.chosen_paths import ChosenPathConfig
from fundloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    TEXT_SCHEMA,
    compute_connected_components,
    generate_text,
    run_named_query,
    generate_words,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def brute_force_classes(texts: list[list[str]], threshold: float) -> list[tuple]:
    shingles = [
        {tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    return compute_connected_components(range(len(shingles)), edges)


def run_jaccard_join(texts: list[list[str]], paths: ChosenPathConfig) -> list[tuple]:
    docs = make_df(TEXT_SCHEMA, [(n, " ".join(text)) for n, text in enumerate(texts)])
    return collect_sorted_rows(
        cluster_near_duplicates(docs, paths=paths), "doc_id", "class_id", "n_links"
    )


def replace_random_words(
    text: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(text)), n_edits)
    return [
        str(rng.random()) if i in positions else word for i, word in enumerate(text)
    ]


def test_similar_documents_matches_reference_sql(spark, corpus_dir):
    result = queries.similar_documents(spark, corpus_dir).toArrow()
    assert_same_rows(result, run_named_query("similar_documents", corpus_dir))


def test_isolated_pairs_match_at_threshold_but_not_below():
    texts = [generate_words(n, size) for n in range(200) for size in (104, 84 - n % 2)]
    actual = run_jaccard_join(texts, ChosenPathConfig())
    assert (
        actual == brute_force_classes(texts, 0.8)
        and sum(row[2] for row in actual) == 200
    )


@pytest.mark.parametrize(
    ("threshold", "task_sets"), [(0.8, 60), (0.8, 1000), (0.6, 1000)]
)
def test_finds_all_pairs_in_large_clusters_chains_and_shared_passages(
    threshold, task_sets
):
    rng = random.Random(1)
    near_duplicates = [
        replace_random_words(generate_words(1, 150), rng.randint(0, 3), rng)
        for _ in range(150)
    ]
    chain = [generate_words(2, 500)[start : start + 100] for start in range(0, 400, 8)]
    shared_prefix_texts = [
        generate_words(3, 50) + generate_words(100 + n, 45) for n in range(200)
    ]
    texts = rng.sample(near_duplicates + chain + shared_prefix_texts, 400)
    config = ChosenPathConfig(
        threshold, bucket_size=8, task_sets=task_sets, tile_sets=40
    )
    assert run_jaccard_join(texts, config) == brute_force_classes(texts, threshold)


def test_higher_recall_requires_more_runs():
    runs = [
        ChosenPathConfig(recall=recall).runs for recall in (0.5, 0.9, 0.999, 0.99999)
    ]
    assert runs == sorted(set(runs)) and ChosenPathConfig(threshold=1).runs == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathConfig(recall=1)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns():
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text, "a"),
        (3, text + " more", "b"),
        (7, other_text, "c"),
        (7, other_text, "c"),
    ]
    rows += [(None, text, "d"), (8, None, "e"), (9, " ", "f")]
    deduplicated_df = drop_near_duplicates(make_df(f"{TEXT_SCHEMA}, id string", rows))
    assert collect_sorted_rows(deduplicated_df) == [
        rows[4],
        rows[1],
        rows[2],
        *rows[5:],
    ]


def test_empty_input_returns_no_clusters():
    assert cluster_near_duplicates(make_df(TEXT_SCHEMA, [])).isEmpty()


def test_finds_all_pairs_in_templated_texts_of_varying_length():
    rng = random.Random(2)
    template = generate_words(0, 100)
    slot_values = [generate_words(1000 + n, 6) for n in range(60)]
    texts = [template + generate_words(n, rng.randint(0, 40)) for n in range(1, 150)]
    texts += [template + sum(rng.choices(slot_values, k=3), []) for _ in range(150)]
    texts += [replace_random_words(text, 1, rng) for text in texts[:40]]
    config = ChosenPathConfig(bucket_size=12, tile_sets=30)
    assert run_jaccard_join(texts, config) == brute_force_classes(texts, 0.8)


def test_row_replication_for_templated_texts_is_at_most_linear(monkeypatch):
    row_counts = []
    map_groups = jaccard_join.map_groups

    def map_groups_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return map_groups(tiled_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    for count in (300, 1200):
        texts = [
            generate_words(0, 104) + generate_words(n, 25) for n in range(1, count)
        ]
        texts += [text[:-1] for text in texts[::10]]
        actual = run_jaccard_join(texts, ChosenPathConfig(tile_sets=40))
        assert sum(n_links for *_, n_links in actual) == 2 * count // 10
    assert row_counts[1] <= 4 * row_counts[0] and row_counts[1] < 1200
