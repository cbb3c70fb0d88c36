"""Small test corpora and reference implementations. All text is synthetic."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rollcall.llm.corpus import WORD
from rollcall.llm.tokenizing import tokenizer_path

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# The operators' internal and output column names, used to test for collisions with input columns.
CONFLICTING_COLUMNS = (
    "row key label size place variant digest serial bands cell component count length prefix site line removed start "
    "score predicted kept class_id n_links keep_id ids shard before epochs toxic fingerprint word _lane _word a.b"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé zü".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a long n-gram."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_doc(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_numbered_docs(texts, first: int = 0) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts, first)]


def edge_case_docs() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and long texts, duplicates, and an ID with two texts."""
    return [
        make_doc(9001, None, None),
        make_doc(9002, ""),
        make_doc(9003, " \t\r\n\n"),
        make_doc(9004, "one", ""),
        make_doc(-9005, random_text(9005, 30_000)),
        make_doc(9006, random_text(9006, 70)),
        make_doc(9006, random_text(9006, 70)),
        make_doc(9007, random_text(9007, 70), None),
        make_doc(9007, random_text(9008, 70)),
        make_doc(None, random_text(9007, 70)),
        make_doc(None, random_text(9009, 70)),
        make_doc(None, None, None),
        make_doc(2**62, "﻿Été 😀 字字字\x00 é, <|endoftext|> it's　 1.5\r\n" * 4),
    ]


def make_corpus_df(spark, rows: list[dict], clashing: bool = True) -> DataFrame:
    """Build a three-partition DataFrame from `rows`, adding `CONFLICTING_COLUMNS` if `clashing` is set."""
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist(rows or [make_doc(0, "")], SCHEMA)
    ).where(lit(bool(rows)))
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS if clashing else [], lit("extra"))
    ).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").lower())


def ngrams_of(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def similar_texts(texts: list[str | None]) -> list[set[int]]:
    """For each text, brute-force the indices of texts (itself included) that are identical or have Jaccard >= 0.8."""
    ngram_sets = [ngrams_of(text) or {text or ""} for text in texts]
    return [
        {
            n
            for n, right in enumerate(ngram_sets)
            if 9 * len(left & right) >= 4 * (len(left) + len(right))
        }
        for left in ngram_sets
    ]


def component_of(start: int, neighbours: list[set[int]]) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = set().union(*(neighbours[node] for node in frontier)) - visited
    return visited


def doc_sort_key(row: dict) -> float:
    return float("inf") if row["doc_id"] is None else row["doc_id"]


def token_ids(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    encodings = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_by(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def run_documents_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return conn.sql(sql).to_arrow_table()
