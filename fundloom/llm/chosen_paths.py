"""Chosen Path similarity search over MinHash sketches: parameter tuning and the per-task search.

A sketch holds shingles sampled from a set by MinHash, so two sketches match at each position with
probability equal to the sets' Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np

from fundloom.llm.components import find_component_roots

SKETCH_SIZE = 128

# A bucket that is still oversized after this many splits is sent to exact comparison as a whole.
MAX_SPLITS = 8


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings and the search parameters derived from them.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; more similar
    pairs have higher recall. Spark splits a bucket until it has at most ``task_sets`` sets, then a
    task splits it down to ``bucket_size``, which is small enough for brute force. Each side of a
    tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 128
    task_sets: int = 20_000
    tile_sets: int = 1024
    tile_shingles: int = 1_000_000

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "Need a threshold from 0.2 to 1, a recall under 1 and whole shingles."
            )

    @cached_property
    def stride(self) -> int:
        """Shingles sampled per split, targeting a 40% collision probability for a similar pair."""
        return max([1, *(n for n in range(1, 9) if self.threshold**n >= 0.4)])

    @cached_property
    def branches(self) -> int:
        """Branching factor that gives a similar pair at least 1.5 expected collisions per split."""
        return math.ceil(1.5 / self.threshold**self.stride)

    @cached_property
    def likely(self) -> int:
        """Minimum sketch matches for a candidate pair. Uses 10% of the false negative budget."""
        cdf = np.cumsum(self._agreement_chances())
        return int(np.searchsorted(cdf, (1 - self.recall) / 10, side="right"))

    @cached_property
    def close(self) -> float:
        """Pivot matches at which a set's neighbours are candidates too (triangle inequality)."""
        return self.likely + (1 - self.threshold) * SKETCH_SIZE

    @cached_property
    def runs(self) -> int:
        """Repetitions needed to reach the target recall, even at the maximum split depth."""
        collision_prob = (np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE) ** self.stride
        survival_prob = np.ones(SKETCH_SIZE + 1)
        for _ in range(MAX_SPLITS - 1):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** self.branches
        miss_prob = 1 - collision_prob * survival_prob
        miss_prob[: self.likely] = 1
        match_pmf = self._agreement_chances()
        return next(
            runs for runs in count(1) if match_pmf @ miss_prob**runs <= 1 - self.recall
        )

    def hubs(self, sketches: np.ndarray, path: int, depth: int) -> np.ndarray:
        """Return each sketch's root in the candidate graph of a bucket split ``depth`` times."""
        pairs = self._likely_pairs(
            sketches, np.arange(len(sketches)), (path % 2**64,), depth
        )
        return find_component_roots(*map(np.concatenate, zip(*pairs)), len(sketches))

    def _likely_pairs(
        self,
        sketches: np.ndarray,
        members: np.ndarray,
        path: tuple[int, ...],
        depth: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield enough edges to connect all candidate pairs among ``members``.

        Splitting never shrinks a bucket of near-duplicates, so its sets are first compared with a
        random pivot. Recursion stops if all of them form candidate pairs with the pivot, and sets
        with at least ``close`` matches are excluded from further splits.
        """
        bucket = sketches[members]
        if len(members) <= self.bucket_size:
            left, right = np.nonzero(
                count_sketch_matches(bucket[:, None], bucket) >= self.likely
            )
            yield members[left], members[right]
            return
        rng = np.random.default_rng(path)
        pivot = rng.choice(members)
        match_counts = count_sketch_matches(bucket, sketches[pivot])
        is_candidate = (match_counts >= self.likely) | (depth == MAX_SPLITS)
        yield members[is_candidate], np.full(is_candidate.sum(), pivot)
        if is_candidate.all():
            return
        remaining = members[match_counts < self.close]
        for positions in rng.integers(SKETCH_SIZE, size=(self.branches, self.stride)):
            ordered = remaining[np.lexsort(sketches[np.ix_(remaining, positions)].T)]
            keys = sketches[np.ix_(ordered, positions)]
            bounds = np.r_[
                0, 1 + np.flatnonzero(np.diff(keys, axis=0).any(axis=1)), len(remaining)
            ]
            for start, end in np.c_[bounds[:-1], bounds[1:]][np.diff(bounds) > 1]:
                child_path = (*path, *positions, *keys[start])
                yield from self._likely_pairs(
                    sketches, ordered[start:end], child_path, depth + 1
                )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the sketch match count for a pair at the threshold."""
        return reduce(np.convolve, [[1 - self.threshold, self.threshold]] * SKETCH_SIZE)


def count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the positions at which the sketches match."""
    return (left == right).sum(axis=-1, dtype=np.uint8)
