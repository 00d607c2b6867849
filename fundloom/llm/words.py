"""Vectorized word tokenization and Rabin-Karp window hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Two unrelated odd bases, for two independent hashes of a window.
PRIMARY_HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    Equal words share a code. Codes index ``vocabulary``, which holds 64-bit word hashes that are
    stable across batches.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        sizes = pc.list_value_length(tokens).fill_null(0).to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return cls(encoded.indices.to_numpy(), np.r_[0, np.cumsum(sizes)], vocabulary)

    @property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word window that fits within one text."""
        ends = np.repeat(self.offsets[1:], self.sizes)
        return np.flatnonzero(np.arange(len(ends)) + width <= ends)

    def hashes(
        self, starts: np.ndarray, width: int | np.ndarray, base: int = PRIMARY_HASH_BASE
    ) -> np.ndarray:
        """Return each window's Rabin-Karp hash: a polynomial in ``base`` over its word hashes.

        All rolling hashes are computed at once, as differences of one prefix sum modulo 2**64.
        """
        n_words = len(self.codes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.vocabulary[self.codes] * _powers(base, n_words), out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(base, -1, 1 << 64), n_words)
        return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``starts``, which must be distinct."""
        deltas = np.zeros(len(self.codes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating null as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = encoded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The offsets must span the whole array."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix whose output bits look independent."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
