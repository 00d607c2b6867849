"""Random sampling as Spark expressions. Results depend only on the keys, so retries are safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Truncate the negligible tails at this many standard deviations from the mean, plus a fixed margin.
_REACH_DEVIATIONS, _REACH_MARGIN = 9, 20

_SWAP_ROUNDS = 40


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def hypergeometric_quantile(
    successes: Column, population: Column, draws: Column, probability: Column
) -> Column:
    """Return the hypergeometric quantile at ``probability``.

    The sample has ``draws`` items out of ``population``, which contains ``successes`` successes.
    The CDF is inverted in two scans over the ratios of consecutive probabilities: one to compute
    the total mass, and one to find where the cumulative mass exceeds ``probability`` of that total.
    """
    success_rate = successes / F.greatest(population, F.lit(1))
    variance = (
        draws
        * success_rate
        * (1 - success_rate)
        * (1 - draws / F.greatest(population, F.lit(1)))
    )
    half_width = _REACH_DEVIATIONS * F.sqrt(variance) + _REACH_MARGIN
    lower = F.greatest(
        F.lit(0),
        draws + successes - population,
        F.floor(draws * success_rate - half_width),
    )
    upper = F.least(draws, successes, F.ceil(draws * success_rate + half_width))

    def scan_cdf(target_mass: Column) -> Column:
        def accumulate_mass(acc: Column, k: Column) -> Column:
            mass = acc["mass"] + acc["weight"]
            ratio = (successes - k) / (k + 1) * (draws - k)
            weight = acc["weight"] * ratio / (population - successes - draws + k + 1)
            outcome = F.when(acc["mass"] <= acc["goal"], k).otherwise(acc["outcome"])
            return _record(goal=acc["goal"], mass=mass, weight=weight, outcome=outcome)

        initial = _record(
            goal=target_mass, mass=F.lit(0.0), weight=F.lit(1e-150), outcome=lower
        )
        return F.aggregate(F.sequence(lower, upper), initial, accumulate_mass)

    return scan_cdf(probability * scan_cdf(F.lit(0.0))["mass"])["outcome"]


def permute_index(index: Column, size: Column, *keys: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of [0, ``size``), seeded by ``keys``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*keys, round_number), size) - current, size)
        should_swap = F.xxhash64(*keys, round_number, F.greatest(current, partner)) < 0
        return F.when(should_swap, partner).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("long"), swap
    )


def _record(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
