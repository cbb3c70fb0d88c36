"""Batch tokenization inside Spark tasks, using a `tokenizers` file.

A BPE tokenizer never merges across the start of a whitespace run, and about 95% of words are repeats. Texts are
therefore split at boundaries no token can span, and each distinct fragment is encoded once per worker and cached. The
token IDs match those from encoding the full text. If a tokenizer fails a probe for this, texts are encoded unsplit.
"""

import os
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollcall.llm.words import Ragged, sizes_to_offsets

# Token IDs are serialized to binary as unsigned 32-bit little-endian integers.
ID_TYPE = np.dtype("<u4")

TOKENIZING_CHUNK_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

_FRAGMENTS_PER_CALL = 1024
_PROBE_TEXT = "It's 3.50, no?  Two\tlines\n\n end. Él dijo,así  ΟΔΟΣ. a.m. 字 x, 'll "

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def distribute_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get the worker-local `Encoder`."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # A Python worker reuses its copy of a broadcast value across tasks, so the encoder's cache persists too.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts without added special tokens, truncation or padding, and appends `end_id` to each."""

    def __init__(self, definition: str, end_id: int, memo_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._memo_bytes = memo_bytes
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._may_cut = (
            self._ask(_split_fragments(probe)[0]).flatten()
            == self._ask(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        texts = texts.cast(pa.string())
        fragments, fragment_offsets = (
            _split_fragments(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = fragments.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = ids.offsets.to_numpy()[fragment_offsets]
        return Ragged(
            np.insert(ids.flatten().to_numpy(), bounds[1:], self._end_id),
            bounds + np.arange(len(bounds)),
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct fragments in the cache, tokenizing and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > self._memo_bytes:
            self._forget()
        matches = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ask(fragments.take(cache_misses))]
        )
        self._known = pa.concat_arrays([self._known, fragments.take(cache_misses)])
        # Arrow's memory pool would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices)

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = self._ask(self._known)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        batches = batched(texts.to_numpy(zero_copy_only=False), _FRAGMENTS_PER_CALL)
        encodings = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encodings for encoding in batch],
            pa.list_(pa.uint32()),
        )


def _split_fragments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each whitespace run and before any period or comma that follows a letter or digit.

    Return the fragments and the index of each text's first fragment. Ambiguous byte sequences are left unsplit.
    """
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    data = np.frombuffer(buffer, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)

    spaces = np.flatnonzero(data <= ord(" "))
    spaces = spaces[_IS_WHITESPACE[data[spaces]] & (spaces >= 3)]
    prev_bytes = data[spaces - 1]
    may_follow_space = (prev_bytes >= 0x80) & (
        _IS_WHITESPACE_LEAD_BYTE[data[spaces - 2]]
        | _IS_WHITESPACE_LEAD_BYTE[data[spaces - 3]]
    )
    is_boundary[spaces] = (prev_bytes > ord(" ")) & ~may_follow_space

    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation] = _IS_ALPHANUMERIC[data[punctuation - 1]]

    text_bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    ), np.searchsorted(offsets, text_bounds)


def ids_column(ids: Ragged) -> pa.BinaryArray:
    """Serialize each list of token IDs as one binary value of `ID_TYPE` integers."""
    offsets = pa.py_buffer((ids.bounds * ID_TYPE.itemsize).astype(np.int64))
    values = pa.py_buffer(np.ascontiguousarray(ids.values, ID_TYPE))
    return pa.Array.from_buffers(
        pa.large_binary(), len(ids.bounds) - 1, [None, offsets, values]
    ).cast(pa.binary())
