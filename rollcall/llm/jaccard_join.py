"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash banding.

Words are split on ASCII whitespace and lowercased. Every link is verified on the full n-gram sets, so there are no
false positives; `Similarity.recall` bounds the probability of a false negative. See `linking` for how groups of any
size are verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from rollcall.llm.corpus import (
    ROW_KEY,
    nest_row,
    alias_columns,
    row_key,
    text_digest,
    unnest_row,
    valid_utf8_text,
)
from rollcall.llm.linking import TILE_TEXTS, link_texts
from rollcall.llm.minhash import Similarity, compute_signatures
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

NEAR_DUPLICATE_SIMILARITY = Similarity()


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return one row per input row: `doc_id`, `class_id`, `n_links` and `kept`.

    `n_links` is the number of other rows that are similar or identical to this one. A cluster is a connected component
    of those links. Its `class_id` is its smallest `doc_id`, and only that row is marked `kept`.

    Null text is treated as empty, and a text without words is linked only to identical texts. Null ids sort last.
    Duplicate rows match each other, and at most one of them is kept. Empty input returns no rows.
    """
    return _cluster_documents(docs, similarity, tile_texts, count_links=True).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return the rows that `jaccard_join` keeps, one per cluster, with all their columns."""
    kept_keys = (
        _cluster_documents(docs, similarity, tile_texts, count_links=False)
        .where("kept")
        .select(*ROW_KEY)
    )
    return unnest_row(
        nest_row(docs, **row_key())
        .join(kept_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
    )


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, tile_texts: int, count_links: bool
) -> DataFrame:
    text = valid_utf8_text()
    texts = docs.select(
        "doc_id",
        *alias_columns(row_key()),
        text_digest(text).alias("digest"),
        text.alias("text")
    )
    with staged(compute_signatures(texts, similarity)) as signatures:
        links = link_texts(signatures, texts, similarity, count_links, tile_texts)
        linked = skew_aware_join(
            signatures.drop("bands"), links, ["digest"], row_id=["serial"]
        )
        rows = checkpoint(
            linked.withColumn("component", coalesce("component", "digest")).drop(
                "digest"
            )
        )
    representative = F.min(struct(*ROW_KEY, "serial", "doc_id"))
    clusters = rows.groupBy("component").agg(
        representative.alias("first"), count("*").alias("size")
    )
    clustered = skew_aware_join(
        rows, clusters, ["component"], "inner", row_id=["serial"]
    )
    if count_links:
        clustered = clustered.withColumn(
            "n_links", coalesce("n_links", col("size") - 1)
        )
    return clustered.withColumns(
        {"class_id": col("first.doc_id"), "kept": col("serial") == col("first.serial")}
    )
