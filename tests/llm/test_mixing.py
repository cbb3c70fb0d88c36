from collections import Counter
from itertools import cycle

import pytest

from rollcall.llm import queries
from rollcall.llm.mixing import Recipe, mix_documents, plan_mix
from tests.llm.support import (
    make_corpus_df,
    make_doc,
    edge_case_docs,
    random_text,
    count_by,
    words_of,
)
from tests.support import row_multiset, read_exported_rows, records

SOURCES = ["hot", "hot", "hot", "B", "a", "é", "😀", "￿", None]
ROWS = (
    [make_doc(n, random_text(n, n % 40), SOURCES[n % 9]) for n in range(400)]
    + edge_case_docs()
    + [make_doc(1000, " ", "no words")]
)


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Compute targets iteratively: cap sources that exceed `max_epochs` and redistribute the remaining budget."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        remaining = budget * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * weight / (sum(uncapped_weights.values()) or 1)
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def n_words(row: dict) -> int:
    return len(words_of(row["text"]))


def assert_matches_recipe(plan: list[dict], rows: list[dict], recipe: Recipe) -> None:
    sizes = sum_by_source(rows, n_words)
    if isinstance(recipe.weights, dict):
        weights = Counter(recipe.weights)
    else:
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(recipe.weights),
            )
        )
    targets = reference_targets(sizes, weights, recipe.budget, recipe.max_epochs)
    assert count_by(plan, "doc_id", "size") == Counter(
        (row["doc_id"], n_words(row)) for row in rows
    )
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= recipe.max_epochs * row["size"]
    assert dict(sum_by_source(plan, lambda row: row["taken"])) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        max(
            sum_by_source(
                plan, lambda row: row["taken"] % (row["size"] or 1) > 0
            ).values()
        )
        <= 1
    )


def test_sample_meets_every_source_budget(spark, sample_export):
    assert_matches_recipe(
        records(queries.source_mix(spark, sample_export)),
        read_exported_rows(sample_export, "documents"),
        queries.MIX,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "recipe",
    [queries.MIX, Recipe({"hot": 1, None: 3, "absent": 9}, 0.1), Recipe([1], 9, 3)],
)
def test_mixed_word_counts_match_plan_with_edge_cases(spark, recipe):
    docs_df = make_corpus_df(spark, ROWS)
    plan = records(plan_mix(docs_df, recipe))
    mixed_df = mix_documents(docs_df, recipe)
    assert_matches_recipe(plan, ROWS, recipe)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = records(mixed_df)
    assert sum_by_source(mixed_rows, n_words) == sum_by_source(
        plan, lambda row: row["taken"]
    )
    assert all(
        any((original["text"] or "").startswith(row["text"]) for original in ROWS)
        for row in mixed_rows
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["key"] == "extra"
        for row in mixed_rows
    )


def test_duplicate_rows_at_cutoff_share_word_budget(spark):
    docs_df = make_corpus_df(spark, [make_doc(1, " a b\nc  d e")] * 3)
    recipe = Recipe([1], budget=0.6)
    assert sorted(row["taken"] for row in records(plan_mix(docs_df, recipe))) == [
        0,
        4,
        5,
    ]
    assert [row["text"] for row in records(mix_documents(docs_df, recipe))] == [
        " a b\nc"
    ] * 3


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus_df(spark, ROWS)
    recipe = Recipe([1], budget=0.2)
    plan = row_multiset(plan_mix(docs_df, recipe))
    assert plan == row_multiset(plan_mix(docs_df.repartition(7), recipe))
    assert plan != row_multiset(plan_mix(docs_df, Recipe([1], budget=0.2, seed=1)))


@pytest.mark.usefixtures("as_if_large")
def test_weights_many_sources_without_single_partition_shuffle(spark, capsys):
    rows = [
        make_doc(n, "word " * (1 + n * n % 97), f"site{n % 3000}") for n in range(4000)
    ]
    plan_df = plan_mix(make_corpus_df(spark, rows, clashing=False), queries.MIX)
    assert_matches_recipe(records(plan_df), rows, queries.MIX)
    plan_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_corpus_df(spark, []), queries.MIX).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        Recipe([1, -1])
