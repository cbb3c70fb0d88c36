"""Wavelet matrix over one shard of token ids (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).

Each id is encoded as its frequency rank. The first bit plane holds the most significant bit of every code; the codes
are then stably sorted by that bit, the second plane holds their next bit, and so on. Rank and select queries on the
planes trace a single position or token through these sorts in one step per plane, without decoding anything else.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_WORD = np.dtype("<u8")


class BitPlane:
    """A bit vector packed into little-endian 64-bit words, with cumulative popcounts for rank and select."""

    def __init__(self, data: bytes):
        self.words = np.frombuffer(data, _WORD)
        self._ones_before = np.concatenate(
            [[0], np.bitwise_count(self.words[:-1]).cumsum(dtype=np.int64)]
        )

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack `bits`, padding to a word boundary with at least one zero so that `rank` accepts the end position."""
        return cls(
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust((len(bits) // 64 + 1) * 8, b"\0")
        )

    def first(self, n_bits: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=n_bits, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(_WORD) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (_WORD.type(1) << (positions & 63).astype(_WORD)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` (zero-based) for each k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        ranks = ranks - prefix_counts[word_indices]
        positions = 64 * word_indices
        for half in (32, 16, 8, 4, 2, 1):
            lower_counts = np.bitwise_count(words & ((1 << half) - 1))
            is_upper = ranks >= lower_counts
            words = np.where(is_upper, words >> half, words)
            ranks = ranks - is_upper * lower_counts
            positions = positions + is_upper * half
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of `length` ids stored as bit `planes`. `alphabet` lists the distinct ids, most frequent first."""

    length: int
    alphabet: np.ndarray
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet.astype(np.uint32), planes)

    def decode(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each plane's sort, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.first(self.length)
            zero_positions = np.flatnonzero(~bits)
            unsorted = np.empty_like(codes)
            unsorted[zero_positions] = codes[: len(zero_positions)]
            unsorted[np.flatnonzero(bits)] = codes[len(zero_positions) :] | (1 << shift)
            codes = unsorted
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = self._down(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in the range [`start`, `end`)."""
        _, (lo, hi) = self._follow(token, start, self.length if end is None else end)
        return int(hi - lo)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        bits, (lo, hi) = self._follow(token, 0, self.length)
        positions = np.arange(lo, hi)
        for plane, bit in reversed(list(zip(self.planes, bits, strict=False))):
            positions = plane.select(bit, positions - bit * self._n_zeros(plane))
        return positions

    def _follow(
        self, token: int, start: int, end: int
    ) -> tuple[list[bool], np.ndarray]:
        """Return the bits of the token's code and the range its occurrences occupy after the last plane's sort."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return [], np.zeros(2, np.int64)
        bits = [
            bool(codes[0] >> shift & 1) for shift in reversed(range(len(self.planes)))
        ]
        bounds = np.array([start, end])
        for plane, bit in zip(self.planes, bits, strict=True):
            bounds = self._down(plane, bit, bounds)
        return bits, bounds

    def _down(
        self, plane: BitPlane, bits: np.ndarray | bool, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self._n_zeros(plane) + ones_before, positions - ones_before
        )

    def _n_zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])
