"""Document fingerprints from closed syncmers, as column expressions of built-in functions.

A k-mer, that is k consecutive code points, is a closed syncmer if the substring of length s with the least hash lies at
its start or its end (Edgar, "Syncmers are more sensitive than minimizers", PeerJ 2021). That depends on the k-mer
alone, so a passage has the same anchors whatever surrounds it. About 2 in k - s + 1 positions are anchors, and two
texts that share 2k - s - 1 code points in a row are sure to share one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    count_distinct,
    crc32,
    encode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rollcall.llm.corpus import bind, text_or_empty
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

# Bytes per code point in UTF-32, where a substring is found at once. In UTF-8 it takes a scan from the text's start.
_HASH_BYTES = 4


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmers of `k` code points, with inner substrings of `s`."""

    k: int = 40
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k or (self.k - self.s) % 2:
            raise ValueError(
                "k must exceed s, which must be positive, by an even number"
            )

    def anchors(self, text: Column) -> Column:
        """The syncmers of a text in order, as structs of `position` (code points from 0) and `hash`.

        If several inner substrings tie for the least hash, one at an edge is enough. A text too short to hold a syncmer
        is its own only anchor, and a null or empty text has none.
        """

        def of_encoded(encoded: Column) -> Column:
            def anchor(position: Column, length: Column | int) -> Column:
                content = substring(encoded, position * _HASH_BYTES + 1, length)
                return struct(
                    position.alias("position"), xxhash64(content).alias("hash")
                )

            def of_positions(positions: Column) -> Column:
                found = transform(
                    positions, lambda position: anchor(position, self.k * _HASH_BYTES)
                )
                itself = array_repeat(
                    anchor(lit(0), F.length(encoded)), least(F.length(encoded), lit(1))
                )
                return when(array_size(positions) > 0, found).otherwise(itself)

            holds_kmer = F.length(encoded) >= self.k * _HASH_BYTES
            return bind(
                of_positions,
                when(holds_kmer, bind(self._positions, self._hash_blocks(encoded))),
            )

        return bind(of_encoded, encode(coalesce(text, lit("")), "UTF-32"))

    def fingerprint(self, text: Column) -> Column:
        """The sorted set of the upper 32 bits of a text's anchor hashes, which are enough to compare two texts."""
        short_hashes = transform(
            self.anchors(text), lambda anchor: shiftrightunsigned(anchor["hash"], 32)
        )
        return sort_array(array_distinct(short_hashes))

    @property
    def _block(self) -> int:
        return (self.k - self.s) // 2

    def _hash_blocks(self, encoded: Column) -> Column:
        """The hashes of all substrings of length s, in blocks of (k - s) / 2."""
        last = F.length(encoded) - (self.s * _HASH_BYTES - 1)

        def hashes(first: Column) -> Column:
            offsets = sequence(
                first,
                least(first + (self._block - 1) * _HASH_BYTES, last),
                lit(_HASH_BYTES),
            )
            return transform(
                offsets,
                lambda offset: crc32(substring(encoded, offset, self.s * _HASH_BYTES)),
            )

        return transform(sequence(lit(1), last, lit(self._block * _HASH_BYTES)), hashes)

    def _positions(self, blocks: Column) -> Column:
        """A k-mer's substrings run from one block over the whole next one to the same place in the third.

        The middle block's least hash is found once, and rules out most k-mers with a single comparison.
        """

        def closed_places(head: Column, least_between: Column, tail: Column) -> Column:
            def is_closed(place: Column) -> Column:
                edge = least(head[place], tail[place])
                in_head = F.slice(head, place + 1, self._block)
                in_tail = F.slice(tail, 1, place + 1)
                return (
                    (edge <= least_between)
                    & (edge <= array_min(in_head))
                    & (edge <= array_min(in_tail))
                )

            return F.filter(sequence(lit(0), size(tail) - 1), is_closed)

        def in_block(number: Column) -> Column:
            places = bind(
                closed_places,
                blocks[number],
                array_min(blocks[number + 1]),
                blocks[number + 2],
            )
            return transform(places, lambda place: number * self._block + place)

        return flatten(transform(sequence(lit(0), size(blocks) - 3), in_block))


SYNCMERS = Syncmers()


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    kind: Syncmers = SYNCMERS,
) -> DataFrame:
    """Add the fingerprint of the whole column `text`, without any shuffle. A column called `name` is replaced.

    Each row stands alone, so repeated rows and nulls elsewhere pass through. Null and empty texts get the empty set,
    and an empty table gives no rows.
    """
    return docs.withColumn(name, kind.fingerprint(col(text)))


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints. Two empty ones are alike."""

    def of_sizes(n_shared: Column, n_total: Column) -> Column:
        return coalesce(try_divide(n_shared, n_total - n_shared), lit(1.0))

    return bind(of_sizes, size(array_intersect(one, other)), size(one) + size(other))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text, with eight hex digits for each hash."""
    return array_join(
        transform(fingerprint, lambda value: lpad(F.hex(value), 8, "0")), ""
    )


def aligned_passages(docs: DataFrame, kind: Syncmers = SYNCMERS) -> DataFrame:
    """Where documents line up with earlier ones: `doc_id`, `start`, `length`, `origin_id`, `origin_start`, `n_anchors`.

    Each anchor is matched with its first occurrence in the corpus only, so the matches grow no faster than the corpus.
    Matches with the same origin at the same distance form one passage, from the first anchor to the end of the last.
    Rows without an id or shorter than k are ignored, and a repeated row counts once.
    """
    long_enough = docs.where(col("doc_id").isNotNull() & (F.length("text") >= kind.k))
    anchors = checkpoint(
        long_enough.select("doc_id", inline(kind.anchors(text_or_empty())))
    )
    origins = anchors.groupBy("hash").agg(
        expr("min((doc_id, position)) AS origin"), F.max("doc_id").alias("last")
    )
    matches = skew_aware_join(
        anchors,
        origins.where("last > origin.doc_id"),
        ["hash"],
        "inner",
        row_id=["doc_id", "position"],
    )
    aligned = matches.where("doc_id > origin.doc_id").withColumn(
        "shift", expr("origin.position - position")
    )
    passages = aligned.groupBy(
        "doc_id", col("origin.doc_id").alias("origin_id"), "shift"
    ).agg(
        F.min("position").alias("start"),
        F.max("position").alias("last"),
        count_distinct("position").alias("n_anchors"),
    )
    length = f"last - start + {kind.k} AS length"
    return passages.selectExpr(
        "doc_id",
        "start",
        length,
        "origin_id",
        "start + shift AS origin_start",
        "n_anchors",
    )
