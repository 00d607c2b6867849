"""Array scans for recurrences that window functions can't express."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each append copies the array, so states are accumulated in chunks and flattened at the end.
_CHUNK_SIZE = 32


def scan(
    array_col: str, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``initial_state`` and the state after each element of ``array_col``.

    ``step`` computes the next state from the previous state and the current element.
    """

    def append_state(states: Column, item: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), item))

    def append_chunk(chunks: Column, chunk_start: Column) -> Column:
        last_state = F.slice(F.element_at(chunks, -1), -1, 1)
        states = F.aggregate(
            F.slice(array_col, chunk_start, _CHUNK_SIZE), last_state, append_state
        )
        return F.array_append(chunks, F.slice(states, 2, _CHUNK_SIZE))

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(array_col), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    return F.flatten(
        F.aggregate(chunk_starts, F.array(F.array(initial_state)), append_chunk)
    )
