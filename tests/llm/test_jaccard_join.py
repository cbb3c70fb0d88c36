import random
from collections import Counter

import pyarrow as pa
import pytest

from rollcall.llm import linking, queries, sql
from rollcall.llm.jaccard_join import drop_near_duplicates, jaccard_join
from rollcall.llm.minhash import Similarity, band_hashes
from tests.llm.support import (
    component_of,
    make_corpus_df,
    replace_random_words,
    make_numbered_docs,
    edge_case_docs,
    doc_sort_key,
    random_text,
    similar_texts,
    run_documents_sql,
    count_by,
)
from tests.support import assert_same_rows, records


def varied_rows() -> list[dict]:
    """Return a large sparse cluster, a transitive chain, pairs at and just below threshold, duplicates and short texts."""
    base_text = random_text(1, 150)
    chain_words = random_text(2, 400).split()
    cluster = [replace_random_words(base_text, seed, seed % 5) for seed in range(150)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boundary_texts = [
        random_text(3, 84),
        random_text(3, 104),
        random_text(4, 83),
        random_text(4, 104),
    ]
    short_texts = ["Two words", "two\nWORDS ", "two words more"]
    return edge_case_docs() + make_numbered_docs(
        [*cluster, *cluster[:20], *chain, *boundary_texts, *short_texts]
    )


def test_sample_matches_reference_sql(spark, sample_export):
    assert_same_rows(
        queries.near_copy_classes(spark, sample_export),
        run_documents_sql(sample_export, sql.JACCARD_CLASSES),
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_and_link_counts_match_brute_force_across_tiles(spark):
    rows = varied_rows()
    neighbours = similar_texts([row["text"] for row in rows])
    representatives = [
        min(sorted(component_of(n, neighbours)), key=lambda n: doc_sort_key(rows[n]))
        for n in range(len(rows))
    ]
    expected = Counter(
        (
            row["doc_id"],
            rows[representatives[n]]["doc_id"],
            len(neighbours[n]) - 1,
            representatives[n] == n,
        )
        for n, row in enumerate(rows)
    )
    docs_df = make_corpus_df(spark, rows)
    assert (
        count_by(
            records(jaccard_join(docs_df, tile_texts=16)),
            "doc_id",
            "class_id",
            "n_links",
            "kept",
        )
        == expected
    )

    deduped_df = drop_near_duplicates(docs_df, tile_texts=16)
    assert deduped_df.columns == docs_df.columns
    assert count_by(records(deduped_df), "doc_id", "text") == count_by(
        [rows[n] for n in set(representatives)], "doc_id", "text"
    )


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_verify = linking._verify_tiles
    monkeypatch.setattr(
        linking,
        "_verify_tiles",
        lambda tiles_df, similarity: tile_row_counts.append(tiles_df.count())
        or original_verify(tiles_df, similarity),
    )
    result_df = jaccard_join(
        make_corpus_df(
            spark,
            make_numbered_docs(
                replace_random_words(random_text(1, 300), seed, 1)
                for seed in range(1500)
            ),
        )
    )
    assert count_by(records(result_df), "class_id", "n_links") == {(0, 1499): 1500}
    assert tile_row_counts == [0]


def test_deduplicates_sparse_cluster_with_linear_work(spark, monkeypatch):
    """Each text has three of twelve possible edits and matches only texts that share at least two of them."""
    tile_row_counts = []
    original_tiles = linking._tiles
    words = random_text(1, 150).split()
    monkeypatch.setattr(
        linking,
        "_tiles",
        lambda *args, **kwargs: tile_row_counts.append(
            original_tiles(*args, **kwargs).count()
        )
        or original_tiles(*args, **kwargs),
    )

    def make_variant(seed: int) -> str:
        edit_positions = random.Random(seed).sample(range(6, 150, 12), 3)
        return (
            " ".join(
                f"edit{n}" if n in edit_positions else word
                for n, word in enumerate(words)
            )
            + f" end{seed}"
        )

    deduped_df = drop_near_duplicates(
        make_corpus_df(
            spark, make_numbered_docs(map(make_variant, range(2000))), clashing=False
        ),
        tile_texts=48,
    )
    assert [row["doc_id"] for row in records(deduped_df)] == [0]
    # Each text is in at most one LSH bucket per band, and sampling a bucket produces about two rows per text.
    n_sampled, n_remaining = tile_row_counts
    assert n_sampled <= 2 * 2000 * Similarity().banding().bands and n_remaining == 0


def test_band_collision_rate_matches_expected_probability():
    similarity = Similarity(recall=0.9, max_hashes=64)
    banding = similarity.banding()
    assert banding.bands * banding.rows <= 64 and banding.collision_chance(0.8) >= 0.9
    text_arrays = (
        pa.array([random_text(seed, n_words) for seed in range(3000)])
        for n_words in (84, 104)
    )
    left, right = (
        band_hashes(similarity.ngrams(texts), banding).values.reshape(3000, -1)
        for texts in text_arrays
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.collision_chance(0.8), abs=0.02
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Similarity(threshold=0.1, max_hashes=8).banding()


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_corpus_df(spark, [])).isEmpty()
