"""Turn MinHash LSH collisions into verified edges and connected components, without materializing all candidate pairs.

Texts are keyed by digest, so exact duplicates collapse into a single text.

1. Band hashes are shuffled, and each LSH bucket picks its lowest-ranked member as leader. Buckets with the same leader
   merge into a **cell**. Every candidate pair thus shares a cell, and a text is replicated per cell, not per band.
2. Each text is compared with the leader of its first cell, and joins that **leader cluster** (`circle`) if it is similar
   enough that intra-cluster edges need no verification. This resolves large near-duplicate groups in linear time.
3. If only components are needed, the texts in a large cell are compared with a sample of it, and linked clusters merge.
   This resolves a large group in linear time even when most of its members are far from the leader.
4. The remaining pairs are compared in **tiles** of bounded size, each pair only in the first cell it shares. A tile
   returns each member's link count and a spanning forest, so its output is no larger than its input.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from rollcall.llm.minhash import Similarity
from rollcall.llm.overlaps import (
    overlap_matrix,
    pairwise_overlaps,
    meets_jaccard_threshold,
)
from rollcall.llm.screen import bloom_filter
from rollcall.llm.words import Ragged, sizes_to_offsets, chunks
from rollcall.operators.components import connected_components, min_component_labels
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint, staged

# Approximate maximum number of texts per tile side. Fewer fit if they are longer than `_TYPICAL_BYTES`.
TILE_TEXTS = 512

_TYPICAL_BYTES = 4096


def link_texts(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    count_links: bool,
    tile_texts: int = TILE_TEXTS,
) -> DataFrame:
    """Return the `digest` and `component` of each text that is similar to a different text.

    `texts` has `digest` and `text` columns, and `signatures` is its materialized `compute_signatures` output. If
    `count_links` is set, also return `n_links`, the number of other rows that are similar to a row with that text.
    """
    # Jaccard distance is a metric, so texts within half the maximum distance of a leader are all similar to each other.
    # If only components are needed, an edge to the leader is enough.
    leader_threshold = (
        (1 + similarity.threshold) / 2 if count_links else similarity.threshold
    )
    with staged(_candidate_texts(signatures, texts)) as candidates:
        circled = checkpoint(
            _assign_leader_clusters(candidates, similarity, leader_threshold)
        )
    edges = circled.select("digest", "circle")
    grids = checkpoint(_plan_tile_grids(circled, tile_texts))
    # A grid with a single row of tiles already takes linear time.
    large_grids = grids.where("n_rows > 1")
    if not count_links and not large_grids.isEmpty():
        merged = _merge_leader_clusters(
            _tiles(circled, large_grids, first_column_only=True), similarity
        )
        with_components = skew_aware_join(
            circled, merged, ["circle"], row_id=["digest"], n_keys=merged.count()
        )
        circled = with_components.withColumn(
            "circle", coalesce("component", "circle")
        ).drop("component")
        edges = edges.union(merged)
        grids = checkpoint(_plan_tile_grids(circled, tile_texts))
    verified = checkpoint(_verify_tiles(_tiles(circled, grids), similarity))

    edges = edges.union(verified.select("digest", "root")).toDF("a", "b")
    components = connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "digest"
    )
    return (
        components.join(_link_counts(circled, verified), "digest")
        if count_links
        else components
    )


def _candidate_texts(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct text that shares an LSH bucket with another, with its `copies` count and sorted `cells`."""
    bands = signatures.select("digest", "serial", explode("bands").alias("band"))
    rank = xxhash64("digest")
    rank_bounds = bands.groupBy("band").agg(
        F.min(rank).alias("cell"), F.max(rank).alias("last")
    )
    with staged(rank_bounds.where("cell != last").drop("last")) as buckets:
        colliding = skew_aware_join(
            bloom_filter(bands, buckets, ["band"]),
            buckets,
            ["band"],
            "inner",
            row_id=["serial"],
        )
        cells = checkpoint(
            colliding.groupBy("digest").agg(
                sort_array(collect_set("cell")).alias("cells")
            )
        )
    prefiltered = bloom_filter(texts.select("digest", "text"), cells, ["digest"])
    deduplicated = prefiltered.groupBy("digest").agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    return deduplicated.join(cells, "digest")


def _assign_leader_clusters(
    candidates: DataFrame, similarity: Similarity, leader_threshold: float
) -> DataFrame:
    """Add `circle`: the digest of the first cell's leader if `leader_threshold` is met, else the text's own digest."""
    leader_rows = candidates.withColumn("cell", xxhash64("digest")).where(
        "array_contains(cells, cell)"
    )
    leaders = leader_rows.groupBy("cell").agg(
        F.min(struct("digest", "text")).alias("leader")
    )
    assigned = candidates.withColumn("cell", col("cells")[0])
    is_leader = col("cell") == xxhash64("digest")
    paired = skew_aware_join(
        assigned.where(~is_leader), leaders, ["cell"], "inner", row_id=["digest"]
    ).drop("cell")

    def compare_to_leader(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            leader_digests, leader_texts = chunk["leader"].flatten()
            sizes = pairwise_overlaps(
                similarity.ngrams(chunk["text"]), similarity.ngrams(leader_texts)
            )
            cluster_ids = pc.if_else(
                meets_jaccard_threshold(*sizes, leader_threshold),
                leader_digests,
                chunk["digest"],
            )
            yield chunk.drop_columns("leader").append_column("circle", cluster_ids)

    non_leaders = paired.mapInArrow(
        compare_to_leader, f"{candidates.schema.toDDL()}, circle binary"
    )
    return non_leaders.unionByName(
        assigned.where(is_leader).drop("cell").withColumn("circle", col("digest"))
    )


def _plan_tile_grids(circled: DataFrame, tile_texts: int) -> DataFrame:
    """Return each multi-cluster cell's largest cluster (`main_circle`) and tile grid shape (`n_rows`, `n_columns`)."""
    load = greatest(octet_length("text"), lit(_TYPICAL_BYTES))
    clusters = (
        circled.withColumn("cell", explode("cells"))
        .groupBy("cell", "circle")
        .agg(F.sum(load).alias("load"))
    )
    cells = clusters.groupBy("cell").agg(
        F.max(struct("load", "circle")).alias("main"), F.sum("load").alias("load")
    )
    bytes_per_side = tile_texts * _TYPICAL_BYTES
    return cells.where("load > main.load").selectExpr(
        "cell",
        "main.circle AS main_circle",
        f"int(ceil((load - main.load) / {bytes_per_side})) AS n_rows",
        f"int(ceil(load / {bytes_per_side})) AS n_columns",
    )


def _tiles(
    circled: DataFrame, grids: DataFrame, first_column_only: bool = False
) -> DataFrame:
    """Hash-partition each cell's texts into grid columns, and those outside its largest cluster into rows as well."""
    exploded = circled.withColumn("cell", explode("cells"))
    assigned = skew_aware_join(
        exploded, grids, ["cell"], "inner", row_id=["digest"], n_keys=grids.count()
    ).withColumns(
        {
            "own_row": expr("if(circle = main_circle, -1, pmod(hash(digest), n_rows))"),
            "own_column": expr("pmod(hash(digest), n_columns)"),
        }
    )
    last_column = "0" if first_column_only else "n_columns - 1"
    column_tiles = "transform(sequence(0, n_rows - 1), number -> named_struct('row', number, 'column', own_column))"
    row_tiles = f"transform(sequence(0, {last_column}), number -> named_struct('row', own_row, 'column', number))"
    tiles = f"array_union(if(own_column <= {last_column}, {column_tiles}, array()), if(own_row >= 0, {row_tiles}, array()))"
    return assigned.selectExpr("*", f"inline({tiles})").drop(
        "main_circle", "n_rows", "n_columns"
    )


def _merge_leader_clusters(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `component` of each cluster (`circle`) that is connected to another by a similar pair in a tile."""

    def find_cluster_edges(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tile = table.combine_chunks().to_batches()[0]
        rows, columns, is_link = _similar_pairs(
            key[1].as_py(), key[2].as_py(), tile, similarity
        )
        clusters = tile["circle"].dictionary_encode()
        codes, (row_idx, column_idx) = clusters.indices.to_numpy(), np.nonzero(is_link)
        roots = min_component_labels(
            codes[rows[row_idx]], codes[columns[column_idx]], len(clusters.dictionary)
        )
        return pa.table(
            {"a": clusters.dictionary, "b": clusters.dictionary.take(roots)}
        )

    edges = tiles.groupBy("cell", "row", "column").applyInArrow(
        find_cluster_edges, "a binary, b binary"
    )
    return connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "circle"
    )


def _similar_pairs(
    row: int, column: int, tile: pa.RecordBatch, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return the indices of the tile's row texts and column texts, and a boolean matrix marking the similar pairs."""
    rows = np.flatnonzero(tile["own_row"].to_numpy() == row)
    columns = np.flatnonzero(tile["own_column"].to_numpy() == column)
    n_shared, sizes = overlap_matrix(similarity.ngrams(tile["text"]), rows, columns)
    return (
        rows,
        columns,
        meets_jaccard_threshold(
            n_shared, sizes[rows, None], sizes[columns], similarity.threshold
        ),
    )


def _verify_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    def verify(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _verify_tile(
            *(part.as_py() for part in key),
            tile.combine_chunks().to_batches()[0],
            similarity,
        )

    return tiles.groupBy("cell", "row", "column").applyInArrow(
        verify, "digest binary, root binary, n_links bigint"
    )


def _verify_tile(
    cell: int, row: int, column: int, tile: pa.RecordBatch, similarity: Similarity
) -> pa.Table:
    assigned_rows = tile["own_row"].to_numpy()
    copies = tile["copies"].to_numpy()
    rows, columns, is_link = _similar_pairs(row, column, tile, similarity)

    # A pair of texts outside the largest cluster appears twice in the grid. Deduplicate it by cluster order.
    cluster_ranks = pc.rank(tile["circle"], tiebreaker="dense").to_numpy()
    is_link &= (cluster_ranks[rows, None] < cluster_ranks[columns]) | (
        assigned_rows[columns] < 0
    )
    cells = Ragged(
        tile["cells"].flatten().to_numpy(),
        sizes_to_offsets(tile["cells"].value_lengths().to_numpy()),
    )
    is_link &= overlap_matrix(cells.where(cells.values < cell), rows, columns)[0] == 0

    n_links = np.zeros(tile.num_rows, np.int64)
    n_links[rows] += is_link @ copies[columns]
    n_links[columns] += copies[rows] @ is_link
    row_idx, column_idx = np.nonzero(is_link)
    roots = tile["digest"].take(
        min_component_labels(rows[row_idx], columns[column_idx], tile.num_rows)
    )
    return pa.table(
        {"digest": tile["digest"], "root": roots, "n_links": n_links}
    ).filter(n_links > 0)


def _link_counts(circled: DataFrame, verified: DataFrame) -> DataFrame:
    cluster_links = circled.groupBy("circle").agg(
        (F.sum("copies") - 1).alias("n_links")
    )
    intra_cluster = skew_aware_join(
        circled.select("digest", "circle"),
        cluster_links,
        ["circle"],
        "inner",
        row_id=["digest"],
    )
    combined = intra_cluster.drop("circle").unionByName(verified.drop("root"))
    return combined.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
