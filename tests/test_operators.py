"""Tests comparing distributed operators with brute-force results on synthetic, skewed, multi-partition data."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from rollcall.operators.components import connected_components
from rollcall.operators.ordering import (
    Ordered,
    number_rows,
    previous_value,
    running_max,
    running_sum,
)
from rollcall.operators.similarity import find_similar_pairs
from rollcall.operators.skew import skew_aware_join, repeat_rows
from rollcall.runtime import control_frame
from tests.support import row_multiset, records, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_shuffled_frame(spark, rows: list, schema: str):
    return control_frame(spark, random.Random(0).sample(rows, len(rows)), schema)


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row["task"] for row in records(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_contiguous_across_partitions(spark):
    keys = [n**5 for n in range(-100, 400)]
    numbered = number_rows(
        create_shuffled_frame(spark, [(key,) for key in keys], "key bigint"),
        ["key"],
        "id",
        start=2**40,
    )
    assert sorted(row_multiset(numbered.rows)) == [
        (key, 2**40 + n) for n, key in enumerate(keys)
    ]
    assert numbered.n_rows == len(keys)
    assert get_max_partition_share(numbered.rows) < 0.4


def test_number_rows_reserves_ranges_by_size_column(spark):
    sizes = [1 + n * 7 % 5 for n in range(200)]
    numbered = number_rows(
        create_shuffled_frame(spark, list(enumerate(sizes)), "key int, size int"),
        ["key"],
        "first",
        size="size",
    )
    assert [first for _, _, first in sorted(row_multiset(numbered.rows))] == list(
        accumulate(sizes[:-1], initial=1)
    )
    assert numbered.n_numbers == sum(sizes)


def test_running_aggregates_handle_hot_key_spanning_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("ahhhhhhhhz"), position, rng.randrange(-50, 50))
        for position in range(400)
    ]
    ordered = Ordered.by(
        create_shuffled_frame(spark, rows, "key string, turn int, value int"),
        ["key"],
        ["turn"],
    )
    running = ordered.with_earlier(
        total=running_sum("value"),
        top=running_max("value"),
        last=previous_value("value"),
    )

    def compute_expected(key: str, position: int) -> tuple:
        preceding = [value for row_key, _, value in rows[:position] if row_key == key]
        return (
            position,
            sum(preceding),
            max(preceding, default=None),
            preceding[-1] if preceding else None,
        )

    assert row_multiset(running.rows.select("turn", "total", "top", "last")) == Counter(
        compute_expected(*row[:2]) for row in rows
    )
    assert get_max_partition_share(running.rows) < 0.4


def test_skew_aware_join_distributes_hot_key_and_matches_nulls(spark):
    keys = [[None, n, 0, 0, 0, 0][n % 6] for n in range(3000)]
    lookup = {None: "null", **{key: f"v{key}" for key in range(0, 3000, 5)}}
    skewed_df = create_shuffled_frame(spark, list(enumerate(keys)), "id int, key int")
    joined_df = skew_aware_join(
        skewed_df,
        control_frame(spark, list(lookup.items()), "key int, value string"),
        ["key"],
        row_id=["id"],
    )
    assert row_multiset(joined_df) == Counter(
        (n, key, lookup.get(key)) for n, key in enumerate(keys)
    )
    assert get_max_partition_share(joined_df) < 0.5


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {"once": 1, "edge": 1024, "over": 1025, "hot": 20_000}
    repeated_df = repeat_rows(
        control_frame(spark, list(repeat_counts.items()), "name string, times bigint"),
        "times",
    )
    assert Counter(values(repeated_df, "name")) == repeat_counts
    assert get_max_partition_share(repeated_df) < 0.4


@pytest.mark.parametrize("edges_in_memory", [100, 1_000_000])
def test_connected_components_finds_chain_star_and_pairs(spark, edges_in_memory):
    chain = [f"c{n}" for n in random.Random(2).sample(range(300), 300)]
    star = ["hub", *(f"s{n}" for n in range(300))]
    pairs = [(f"a{n}", f"b{n}") for n in range(20)]
    edges = [
        *pairwise(chain),
        *(("hub", neighbor) for neighbor in star),
        *pairs,
        *pairs,
    ]
    members = {}
    for node, component in row_multiset(
        connected_components(
            create_shuffled_frame(spark, edges, "a string, b string"), edges_in_memory
        )
    ):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("bucket_rows", [8, 10_000])
def test_similar_pairs_are_exactly_those_within_edit_distance_two(spark, bucket_rows):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé😀", k=rng.randrange(9))) for _ in range(150)]
    rows = sorted(
        {
            (rng.randrange(2), text)
            for text in [*texts, *(f"maria {text}" for text in texts[:60])]
        }
    )
    pairs_df = find_similar_pairs(
        create_shuffled_frame(spark, rows, "block int, text string"),
        ["block"],
        "text",
        bucket_rows,
    )
    actual_df = pairs_df.selectExpr(
        "left.block",
        "least(left, right).text",
        "greatest(left, right).text",
        "distance",
    )
    assert row_multiset(actual_df) == Counter(
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(rows, 2)
        if block == other_block and edit_distance(a, b) <= 2
    )


def test_similar_pairs_handles_long_strings_with_common_prefix_and_suffix(spark):
    rng = random.Random(4)
    middles = sorted(
        {"".join(rng.choices("abcd", k=rng.randrange(4, 8))) for _ in range(150)}
    )
    rows = [(0, middle, "xy" * 300 + middle + "z" * 600) for middle in middles]
    pairs_df = find_similar_pairs(
        create_shuffled_frame(spark, rows, "block int, middle string, text string"),
        ["block"],
        "text",
        32,
    )
    actual_df = pairs_df.selectExpr(
        "least(left, right).middle", "greatest(left, right).middle"
    )
    assert row_multiset(actual_df) == Counter(
        pair for pair in combinations(middles, 2) if edit_distance(*pair) <= 2
    )
