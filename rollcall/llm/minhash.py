"""MinHash locality-sensitive hashing (LSH): similar texts collide in a band with a configurable probability."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from rollcall.llm.words import (
    GOLDEN_RATIO_64,
    Ragged,
    sizes_to_offsets,
    chunks,
    ngram_hashes,
    mix_hashes,
    word_hashes,
)


class Banding(NamedTuple):
    """LSH banding parameters. Two texts collide if all `rows` MinHash values match in at least one of the `bands`."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of word `n`-grams have a Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`; more similar pairs are almost always found.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, and threshold and recall must lie between 0 and 1"
            )

    def banding(self) -> Banding:
        """Choose the most rows per band that reach `recall` within `max_hashes`, to minimize false positives."""
        best = None
        for rows in range(1, self.max_hashes + 1):
            bands = ceil(log(1 - self.recall) / log1p(-(self.threshold**rows)))
            if bands * rows > self.max_hashes:
                break
            best = Banding(bands, rows)
        if best is None:
            raise ValueError(
                f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
            )
        return best

    def ngrams(self, texts: pa.Array) -> Ragged:
        """Hash each text's word n-grams. A text with fewer than `n` words is treated as a single n-gram."""
        return ngram_hashes(word_hashes(texts), self.n, whole_if_short=True)


def compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace the `text` column with its LSH `bands` (empty if it has no words) and a unique row id, `serial`."""
    banding = similarity.banding()

    def compute_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            bands = band_hashes(similarity.ngrams(chunk["text"]), banding)
            yield chunk.drop_columns("text").append_column("bands", bands.to_arrow())

    signatures = texts.mapInArrow(
        compute_bands, f"{texts.drop('text').schema.toDDL()}, bands array<bigint>"
    )
    return signatures.withColumn("serial", monotonically_increasing_id())


def band_hashes(ngrams: Ragged, banding: Banding) -> Ragged:
    """Return one hash per band for each text. Each permutation multiplies the n-gram hashes by an odd number."""
    has_ngrams = ngrams.sizes > 0
    starts = ngrams.bounds[:-1][has_ngrams]
    values = (ngrams.values >> 32).astype(np.uint32)
    seeds = mix_hashes(
        mix_hashes(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    ).reshape(banding)
    hashes = np.repeat(seeds[:, :1], len(starts), axis=1)
    permuted = np.empty_like(values)
    for band, multipliers in enumerate(seeds.astype(np.uint32) | 1):
        for multiplier in multipliers:
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            hashes[band] = (hashes[band] + min_hashes) * np.uint64(GOLDEN_RATIO_64)
    return Ragged(hashes.T.ravel(), sizes_to_offsets(has_ngrams * banding.bands))
