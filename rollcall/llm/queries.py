"""Entry points that run each operator with its production settings: `query(spark, input_dir) -> DataFrame`.

The input directory contains `documents.parquet`, plus `labels.parquet` for toxicity. Tokenizer files are loaded from
TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2

from rollcall.llm.corpus import read_table, text_or_empty
from rollcall.llm.exact_dedup import exact_duplicates
from rollcall.llm.jaccard_join import jaccard_join
from rollcall.llm.line_dedup import remove_boilerplate
from rollcall.llm.mixing import Recipe, plan_mix
from rollcall.llm.packing import tokenize_and_split, pack_pieces
from rollcall.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from rollcall.llm.substring_dedup import remove_repeated_passages
from rollcall.llm.token_shards import write_token_shards
from rollcall.llm.tokenizing import tokenizer_path
from rollcall.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from rollcall.runtime import scratch_folder

MIX = Recipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 1


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate an earlier passage."""
    return remove_repeated_passages(read_table(spark, input_dir))


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in 10 or more sources."""
    return remove_boilerplate(read_table(spark, input_dir))


def pseudo_likelihood(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, input_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def near_copy_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join(read_table(spark, input_dir))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's location and token ID checksum."""
    pieces = tokenize_and_split(
        read_table(spark, input_dir), tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels outside the holdout set and score every document."""
    docs = read_table(spark, input_dir)
    model = train_toxicity(
        docs, read_table(spark, input_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, and include its text's SHA-256."""
    docs = read_table(spark, input_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return exact_duplicates(docs, carry=["text_sha256"])


def token_shard_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the corpus as token shards to a scratch directory, then read them back and summarize each document."""
    docs = read_table(spark, input_dir)
    tokenizer_file = tokenizer_path(SHARD_TOKENIZER)
    shards = write_token_shards(
        docs, scratch_folder(spark), tokenizer_file, SHARD_END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the data mixture defined by `MIX`."""
    return plan_mix(read_table(spark, input_dir), MIX)
