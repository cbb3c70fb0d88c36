"""Build packed training data from raw documents: `spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Intermediate results are written
as Parquet to shared cluster storage for the next stage to read. All stages except the last return exactly the columns
of `documents` and drop any others. Every stage processes texts of any length without truncation, passes through nulls
in `lang` and `n_chars` without inspecting them, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.corpus import DOCUMENT_COLUMNS, read_table
from rollcall.llm.jaccard_join import drop_near_duplicates
from rollcall.llm.line_dedup import remove_boilerplate
from rollcall.llm.mixing import mix_documents
from rollcall.llm.packing import tokenize_and_split, pack_pieces
from rollcall.llm.queries import MIX, PACKING_END_ID, PACKING_TOKENIZER
from rollcall.llm.tokenizing import tokenizer_path
from rollcall.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from rollcall.runtime import scratch_folder
from rollcall.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on `labels`.

    Predictions depend only on the text, so duplicate rows are kept or dropped together, even if their ID is null. Null
    and empty texts are scored by the bias term alone, so they are kept unless most labels are toxic. If there are no
    labels, nothing is dropped.
    """
    model = train_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    return (
        score_toxicity(docs.select(*DOCUMENT_COLUMNS), model)
        .where("predicted = 0")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping each only in the first document that contains it.

    Documents left empty by the removal are dropped, but texts that were already null or empty are kept. Null sources
    count as a single source, null IDs sort last, and duplicate rows are cleaned identically.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    return cleaned.where("lines_removed = 0 OR text != ''").select(*DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each group of exact or near duplicates.

    Null and empty texts form a single group, null IDs sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. Documents appear once per epoch, and those with no words are dropped.

    Null sources count as a single source, and null IDs are treated like any other ID. Each duplicate row counts towards
    the budget.
    """
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split every row, returning each piece with its token IDs and position in a training sequence.

    Duplicate rows and rows with a null ID are packed like any other. Null or empty text yields only the end token.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_class),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table."""
    docs = read_table(spark, sf_dir)
    scratch_dir = scratch_folder(spark)
    *preprocessing_stages, (_, last_stage) = STAGES
    for name, stage in preprocessing_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_table(spark, scratch_dir, name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
