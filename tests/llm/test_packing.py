import numpy as np
import pytest

from fundloom.llm import queries
from fundloom.llm.packing import pack_best_fit, pack_sequences, compute_sequence_costs
from tests.support import make_df, collect_sorted_rows

COST_BY_CAPACITY = {10: 12, 20: 21, 40: 46}
LENGTH_SCHEMA = "doc_id long, n_tokens int, piece string"


def assert_valid_packing(packed, costs):
    """Assert that each bin holds contiguous chunks and uses the cheapest capacity that fits them."""
    for _, chunks in packed.sort_values("bin_offset").groupby("bin_id"):
        assert list(chunks.bin_offset) == [0, *chunks.n_tokens.cumsum()[:-1]]
        feasible_capacities = [
            capacity for capacity in costs if capacity >= chunks.n_tokens.sum()
        ]
        assert set(chunks.capacity) == {min(feasible_capacities, key=costs.get)}


def reference_best_fit(lengths: list[int], costs: dict) -> list[tuple]:
    """Return each chunk's bin, offset and final capacity by scanning all bins and capacities."""
    capacities, bins, placements = [], [], []
    for i, length in enumerate(lengths):
        free_space = [
            capacity - sum(items) for capacity, items in zip(capacities, bins)
        ]
        candidates = [
            (space, bin_id)
            for bin_id, space in enumerate(free_space)
            if space >= length
        ]
        if not candidates:
            cost_per_token = {}
            for capacity in (capacity for capacity in costs if capacity >= length):
                gap = capacity % length
                overflow_tokens = sum(size for size in lengths if size <= gap) - sum(
                    free_space
                )
                expected_fill = capacity - gap + max(0, min(gap, overflow_tokens))
                cost_per_token[capacity] = costs[capacity] / min(
                    expected_fill, sum(lengths[i:])
                )
            candidates = [(0, len(bins))]
            capacities.append(min(cost_per_token, key=cost_per_token.get))
            bins.append([])
        _, bin_id = min(candidates)
        placements.append((bin_id, sum(bins[bin_id])))
        bins[bin_id].append(length)
    final_capacities = [
        min((c for c in costs if c >= sum(items)), key=costs.get) for items in bins
    ]
    return [(bin_id, offset, final_capacities[bin_id]) for bin_id, offset in placements]


def test_single_pool_packing_matches_reference_best_fit():
    sizes = sorted(np.random.default_rng(3).integers(1, 41, 400).tolist(), reverse=True)
    packed = pack_sequences(
        make_df(LENGTH_SCHEMA, list(enumerate(sizes))), costs=COST_BY_CAPACITY
    )
    actual = collect_sorted_rows(packed, "doc_id", "bin_id", "bin_offset", "capacity")
    assert [row[1:] for row in actual] == reference_best_fit(sizes, COST_BY_CAPACITY)


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([10] * 4, COST_BY_CAPACITY)[2] == [20, 20]
    assert pack_best_fit([13] * 6, COST_BY_CAPACITY)[2] == [40, 40]
    assert pack_best_fit([13, 13, 7, 7], COST_BY_CAPACITY)[2] == [20, 20]


def test_underfilled_bin_is_downsized():
    assert pack_best_fit([6, 3, 3], {9: 10, 10: 10.5}) == ([0, 0, 1], [0, 6, 0], [9, 9])


def test_multiple_capacities_cost_less_than_largest_alone():
    lengths = np.random.default_rng(1).lognormal(6, 1.2, 5000).clip(1, 8192).astype(int)
    sorted_lengths = sorted(lengths.tolist(), reverse=True)
    costs = compute_sequence_costs()
    mixed, single = (
        pack_best_fit(sorted_lengths, cost_table)[2]
        for cost_table in (costs, compute_sequence_costs([8192]))
    )
    assert sum(map(costs.get, mixed)) < 0.95 * sum(map(costs.get, single))
    assert lengths.sum() / sum(mixed) > 0.995


def test_packs_every_token_once_regardless_of_partitioning():
    sizes = np.random.default_rng(2).integers(1, 100, 200).tolist()
    rows = [
        *enumerate(sizes),
        *[(500, 7)] * 150,
        (None, 5),
        (501, None),
        (502, 0),
        (503, -4),
    ]
    docs = make_df(LENGTH_SCHEMA, rows)
    packed = pack_sequences(docs, costs=COST_BY_CAPACITY, pieces_per_pool=100)
    repacked = pack_sequences(
        docs.repartition(5), costs=COST_BY_CAPACITY, pieces_per_pool=100
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(repacked)
    expected_chunks = [
        (doc_id, start // 40, start, min(40, size - start))
        for doc_id, size in rows[:-3]
        for start in range(0, size, 40)
    ]
    assigned_df = packed.where("bin_id IS NOT NULL").select(
        "doc_id", "piece", "doc_offset", "n_tokens"
    )
    assert sorted(map(tuple, assigned_df.collect()), key=str) == sorted(
        expected_chunks, key=str
    )
    unassigned_rows = collect_sorted_rows(
        packed.where("bin_id IS NULL"), "doc_id", "n_tokens"
    )
    assert unassigned_rows == [(501, 0), (502, 0), (503, 0)]
    assert (
        packed.where("doc_id = 500").selectExpr("bin_id >> 32").distinct().count() > 3
    )
    assert_valid_packing(packed.toPandas(), COST_BY_CAPACITY)


def test_accepts_empty_input_and_rejects_empty_costs():
    assert pack_sequences(make_df(LENGTH_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_sequences(make_df(LENGTH_SCHEMA, []), costs={})


def test_packed_documents_includes_all_tokens(spark, corpus_dir):
    packed = queries.packed_documents(spark, corpus_dir).toPandas()
    token_counts = dict(
        collect_sorted_rows(
            queries.token_digests(spark, corpus_dir), "doc_id", "n_tokens"
        )
    )
    assert packed.groupby("doc_id").n_tokens.sum().to_dict() == token_counts
    assert_valid_packing(packed, compute_sequence_costs())
