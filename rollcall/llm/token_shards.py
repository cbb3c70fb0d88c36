"""Store a tokenized corpus as one compressed file per shard, each a wavelet matrix that is searchable without decoding.

    <path>/shards/part-*.parquet   one row per file: alphabet, bit planes, document IDs and document boundaries
    <path>/index/                  one row per shard: shard ID, start position in the corpus and token count

Spark writes the files, so any Hadoop-compatible file system is supported and failed tasks leave no partial output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, monotonically_increasing_id

from rollcall.llm.corpus import valid_utf8_text
from rollcall.llm.prefix_sums import range_totals, with_prefix_sum
from rollcall.llm.tokenizing import (
    ID_TYPE,
    TOKENIZING_CHUNK_BYTES,
    ids_column,
    distribute_encoder,
)
from rollcall.llm.wavelet import BitPlane, WaveletMatrix
from rollcall.llm.words import Ragged, sizes_to_offsets, chunks
from rollcall.runtime import broadcast_if_small

SHARD_TOKENS = 1 << 22

_CONTENT_SCHEMA = "n_tokens long, doc_ids array<long>, doc_bounds array<long>, alphabet binary, planes array<binary>"
_INDEX_SCHEMA = "shard bigint, start bigint, n_tokens bigint"
# monotonically_increasing_id() stores the partition ID above this many low bits.
_TASK_SHIFT = 33


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize each row, append `end_id` and write tokens in ascending `doc_id` order to `path`, which must not exist.

    A shard is flushed once it reaches `shard_tokens`. Documents are never split, so a very long text produces a larger
    shard. Null or empty text is encoded as just `end_id`. Null IDs sort first, ties on ID are ordered by text, and
    duplicate rows are all written. Other columns are ignored, and empty input produces a corpus with no shards.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file, end_id)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_chunks = chunks(batches, TOKENIZING_CHUNK_BYTES)
        return _shard_rows(
            (
                (chunk["doc_id"], get_encoder().encode(chunk["text"]))
                for chunk in doc_chunks
            ),
            shard_tokens,
        )

    texts = docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(build_shards, _CONTENT_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(f"{path}/shards")

    reader = TokenShards(docs.sparkSession, path)
    partition_expr = f"shard >> {_TASK_SHIFT}"
    shard_sizes = reader.shards().selectExpr(
        "0 AS corpus", "shard AS key", f"{partition_expr} AS key_range", "n_tokens"
    )
    index = with_prefix_sum(
        shard_sizes,
        range_totals(shard_sizes, "corpus", "n_tokens"),
        "corpus",
        "n_tokens",
    )
    index.selectExpr("key AS shard", "before AS start", "n_tokens").write.parquet(
        f"{path}/index"
    )
    return reader


def _shard_rows(
    encoded_chunks: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, token_arrays, n_tokens = [], [], 0
    for chunk_doc_ids, tokens in encoded_chunks:
        for doc_id, doc_tokens in zip(
            chunk_doc_ids.to_pylist(),
            np.split(tokens.values, tokens.bounds[1:-1]),
            strict=True,
        ):
            doc_ids.append(doc_id)
            token_arrays.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= shard_tokens:
                yield _shard_row(doc_ids, token_arrays)
                doc_ids, token_arrays, n_tokens = [], [], 0
    if doc_ids:
        yield _shard_row(doc_ids, token_arrays)


def _shard_row(
    doc_ids: Sequence[int | None], token_arrays: Sequence[np.ndarray]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(token_arrays))
    return pa.record_batch(
        {
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_bounds": [
                sizes_to_offsets(np.fromiter(map(len, token_arrays), np.int64))
            ],
            "alphabet": [matrix.alphabet.astype(ID_TYPE).tobytes()],
            "planes": pa.array(
                [[plane.words.tobytes() for plane in matrix.planes]],
                pa.list_(pa.binary()),
            ),
        }
    )


class TokenShards:
    """Reader for a corpus written by `write_token_shards`. Positions are zero-based, corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def shards(self) -> DataFrame:
        return self._spark.read.schema(f"shard bigint, {_CONTENT_SCHEMA}").parquet(
            f"{self._path}/shards"
        )

    def index(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._path}/index")

    def documents(self) -> DataFrame:
        """Decode each document into `doc_id`, `start` position, `n_tokens` and `ids` (32-bit little-endian)."""

        def decode_shard(shard: dict, matrix: WaveletMatrix) -> dict:
            token_ids = Ragged(matrix.decode(), np.array(shard["doc_bounds"]))
            span_columns = {
                "start": shard["start"] + token_ids.bounds[:-1],
                "n_tokens": token_ids.sizes,
            }
            return {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                **span_columns,
                "ids": ids_column(token_ids),
            }

        return self._ask_each(
            decode_shard, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position` and `token` for each in-range position in a small list, reading only matching shards."""
        requested = np.unique(np.array(positions, np.int64))
        positions_lit = lit(requested.tolist()).cast("array<bigint>")
        first = col("start")
        last = expr("start + n_tokens - 1")
        matches = self.index().where(
            exists(positions_lit, lambda position: position.between(first, last))
        )

        def read_tokens(shard: dict, matrix: WaveletMatrix) -> dict:
            in_shard = requested[
                (requested >= shard["start"])
                & (requested < shard["start"] + matrix.length)
            ]
            return {
                "position": in_shard,
                "token": matrix.access(in_shard - shard["start"]).astype(np.int64),
            }

        return self._ask_each(
            read_tokens,
            "position bigint, token bigint",
            only=[row.shard for row in matches.collect()],
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return each requested `token` with its `count` in the corpus."""
        requested = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: dict, matrix: WaveletMatrix) -> dict:
            return {
                "token": requested,
                "count": np.array(
                    [matrix.count(token) for token in requested], np.int64
                ),
            }

        shard_counts = self._ask_each(count_tokens, "token bigint, count bigint")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the corpus `position`, `doc_id` and in-document `offset` of every occurrence of a token."""

        def find_occurrences(shard: dict, matrix: WaveletMatrix) -> dict:
            positions = matrix.occurrences(token)
            bounds = np.array(shard["doc_bounds"])
            doc_indices = np.searchsorted(bounds, positions, side="right") - 1
            doc_ids = pa.array(shard["doc_ids"], pa.int64()).take(doc_indices)
            return {
                "position": shard["start"] + positions,
                "doc_id": doc_ids,
                "offset": positions - bounds[doc_indices],
            }

        return self._ask_each(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def _ask_each(
        self,
        shard_fn: Callable[[dict, WaveletMatrix], dict],
        schema: str,
        only: Sequence[int] | None = None,
    ) -> DataFrame:
        def map_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    [shard] = batch.slice(row_index, 1).to_pylist()
                    alphabet = np.frombuffer(shard["alphabet"], ID_TYPE)
                    planes = list(map(BitPlane, shard["planes"]))
                    yield pa.record_batch(
                        shard_fn(
                            shard, WaveletMatrix(shard["n_tokens"], alphabet, planes)
                        )
                    )

        starts = self.index().select("shard", "start")
        shards = (
            self.shards()
            if only is None
            else self.shards().where(col("shard").isin(only))
        )
        return shards.join(
            broadcast_if_small(starts, starts.count()), "shard"
        ).mapInArrow(map_shards, schema)
