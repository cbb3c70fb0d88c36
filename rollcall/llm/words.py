"""Vectorised word splitting and n-gram hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays take roughly 20 times the memory of the text chunk being processed.
CHUNK_BYTES = 2 << 20

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Ragged(NamedTuple):
    """A ragged array stored as flat values and offsets. List i is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def through(self, lookup: np.ndarray) -> "Ragged":
        """Replace each value with `lookup[value]`."""
        return Ragged(lookup[self.values], self.bounds)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def consecutive_ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return the integers in [start, start + size) for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Ragged(
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
    )


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` of `text`, which must be non-null."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace. Return each text's vocabulary indices and the lowercased vocabulary."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    word_ids = Ragged(
        encoded.indices.to_numpy(), sizes_to_offsets(words.value_lengths().to_numpy())
    )
    return word_ids.where(
        word_ids.values != encoded.dictionary.index("").as_py()
    ), pc.utf8_lower(encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array) -> Ragged:
    """Return a case-insensitive hash of every word in each text."""
    word_ids, vocabulary = split_words(texts)
    return word_ids.through(hash_strings(vocabulary))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to combined hashes, diffusing each input bit across all 64 output bits."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(GOLDEN_RATIO_64)
    return mixed ^ (mixed >> 29)


def ngram_hashes(words: Ragged, n: int, whole_if_short: bool = False) -> Ragged:
    """Hash every word n-gram. A text with fewer than n words yields no hash, or one for all of them if `whole_if_short`.

    Uses a polynomial rolling hash of the word hashes, computed from prefix sums so that the cost is independent of n.
    """
    sizes = words.sizes
    starts = consecutive_ranges(
        words.bounds[:-1], np.maximum(sizes - n + 1, (sizes > 0) & whole_if_short)
    )
    ends = starts.values + np.repeat(np.minimum(sizes, n), starts.sizes)
    powers = np.full(len(words.values), GOLDEN_RATIO_64, np.uint64).cumprod()
    inverses = np.full(
        len(words.values), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (words.values * powers).cumsum()]
    )
    return Ragged(
        mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts.values]) * inverses[starts.values]
        ),
        starts.bounds,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    is_new = np.ones(len(sorted_values), bool)
    is_new[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_new]


def find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_keys`, and their positions in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matches = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]
