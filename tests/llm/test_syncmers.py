import re
import zlib

import pytest
from pyspark.sql.functions import col

from rollcall.llm.syncmers import (
    Syncmers,
    aligned_passages,
    as_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.support import (
    make_corpus_df,
    make_numbered_docs,
    edge_case_docs,
    random_text,
)
from tests.support import records


def closed_syncmers(text: str, k: int, s: int) -> list[int]:
    hashes = [
        zlib.crc32(text[start : start + s].encode("utf-32-be"))
        for start in range(len(text) - s + 1)
    ]
    windows = (hashes[start : start + k - s + 1] for start in range(len(text) - k + 1))
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize("kind", [Syncmers(), Syncmers(k=5, s=3)])
def test_anchors_match_closed_syncmers(spark, kind):
    rows = edge_case_docs() + make_numbered_docs(
        ["a" * 100, "ab" * 50, *(random_text(1, 20)[:n] for n in range(90))]
    )
    actual = records(
        make_corpus_df(spark, rows).select(
            "text", kind.anchors(col("text")).alias("anchors")
        )
    )
    hash_by_content = {}
    for text, anchors in ((row["text"] or "", row["anchors"]) for row in actual):
        expected = closed_syncmers(text, kind.k, kind.s)
        assert [anchor["position"] for anchor in anchors] == (
            expected or [0] * bool(text)
        )
        assert expected or len(text) < 2 * kind.k - kind.s - 1
        for anchor in anchors:
            content = (
                text[anchor["position"] : anchor["position"] + kind.k]
                if expected
                else text
            )
            assert hash_by_content.setdefault(content, anchor["hash"]) == anchor["hash"]
    assert len(actual) == len(rows) and len(set(hash_by_content.values())) == len(
        hash_by_content
    )


def test_fingerprint_similarity_reflects_text_overlap(spark):
    shared_text = random_text(1, 2000)
    pairs = [
        (shared_text, shared_text),
        (shared_text + random_text(2, 2000), random_text(3, 2000) + shared_text),
        (shared_text, random_text(2, 2000)),
        (None, ""),
        ("", "a"),
    ]
    fingerprints_df = with_fingerprint(
        with_fingerprint(spark.createDataFrame(pairs, "text string, other string")),
        "other",
        "its",
    )
    actual = records(
        fingerprints_df.select(
            fingerprint_similarity(col("fingerprint"), col("its")).alias("near"),
            as_hex(col("its")).alias("hex"),
        )
    )
    assert [row["near"] for row in actual] == [
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        1,
        0,
    ]
    assert [len(row["hex"]) for row in actual[-2:]] == [0, 8]


def test_fingerprint_overwrites_existing_column_without_shuffle_or_python_udf(
    spark, capsys
):
    docs_df = with_fingerprint(
        spark.range(3).selectExpr("string(id) AS text", "id AS fingerprint")
    )
    docs_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    assert docs_df.dtypes == [("text", "string"), ("fingerprint", "array<bigint>")]


def test_aligned_passage_has_correct_offsets_in_both_texts(spark):
    passage = random_text(0, 60)
    texts = [
        random_text(1, 10) + passage + random_text(2, 30),
        random_text(3, 45) + passage,
        random_text(4, 90),
    ]
    [match] = records(
        aligned_passages(
            make_corpus_df(spark, make_numbered_docs(texts) + edge_case_docs())
        )
    )
    assert (match["doc_id"], match["origin_id"]) == (1, 0) and match["length"] > len(
        passage
    ) - 64
    assert (
        texts[1][match["start"] :][: match["length"]]
        == texts[0][match["origin_start"] :][: match["length"]]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_fingerprint(make_corpus_df(spark, [])).isEmpty()
        and aligned_passages(make_corpus_df(spark, [])).isEmpty()
    )
