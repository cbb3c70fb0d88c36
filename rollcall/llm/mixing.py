"""Mixing sources to target weights, exact to the word, with built-in functions only.

Each document gets a random key from a hash. A source contributes as many whole epochs as fit into its budget, and then
its documents in the order of their keys until the budget is used up; the document at that point is cut short. Finding
the point is a distributed prefix sum over slim rows. Texts are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    split,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.corpus import (
    WHITESPACE,
    WORD,
    nest_row,
    alias_columns,
    unnest_row,
    text_or_empty,
)
from rollcall.llm.prefix_sums import range_totals, with_key_range, with_prefix_sum
from rollcall.operators.ordering import number_rows
from rollcall.operators.skew import skew_aware_join
from rollcall.runtime import checkpoint

# A source's label is never null, and sorts by code point with the null source last.
_NAMED, _UNNAMED = "0", "1"


@dataclass(frozen=True)
class Recipe:
    """What a mix is made of.

    `weights` either names the sources, and then others weigh nothing, or is a list that is dealt out again and again to
    the sources in code point order, null last. By weight, the sources share `budget` times the words of the corpus.
    None gives more than `max_epochs` times its own words; what it cannot give is shared among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """One row per input row: `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

    Sizes are in words. `taken` counts the document's words in the mix, repeats included, and adds up to each source's
    rounded `target`. The result depends on the rows and the seed, not on how they are partitioned.

    A null text has size 0, the null source is a source, and a null id is an id like any other. Repeated rows each count
    and follow each other in the order. Other columns are ignored. An empty table gives no rows.
    """
    in_last_epoch = greatest(lit(0), least("size", col("rest") - col("before")))
    taken = col("epochs") * col("size") + in_last_epoch
    return _with_cumulative_sizes(docs, recipe).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source"
    )


def mix_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """The mix that `plan_mix` describes: each row of `docs` once for every epoch that takes words from it.

    In each source, at most one document is cut short after a word. If its row is repeated, the repeats share those
    words equally, rounded down. Texts without words are left out. All columns pass through, and `n_chars` is set anew.
    """
    cuts = checkpoint(_compute_cutoffs(_with_cumulative_sizes(docs, recipe)))
    rows = nest_row(docs.where(col("text").rlike(WORD)), **_label_and_key(recipe))
    rows = skew_aware_join(
        rows, cuts, ["label"], "inner", row_id=["key"], n_keys=cuts.count()
    )
    copies = expr("int(epochs) + int(key < cut_key OR key = cut_key AND cut_words > 0)")
    repeated = rows.select(
        "*", posexplode(array_repeat(lit(True), copies)).alias("epoch", "is_taken")
    )
    text = col("row.text")
    is_cut = expr("epoch = epochs AND key = cut_key")
    return unnest_row(
        repeated,
        text=when(is_cut, _truncate_to_words(text, col("cut_words"))).otherwise(text),
    )


def _label_and_key(recipe: Recipe) -> dict[str, Column]:
    label = coalesce(concat(lit(_NAMED), col("source")), lit(_UNNAMED))
    return {
        "label": label,
        "key": xxhash64(lit(recipe.seed), "doc_id", text_or_empty()),
    }


def _with_cumulative_sizes(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Each document's size, the words `before` it in its source, and that source's budget."""
    size = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    slim = docs.select(
        "doc_id", "source", size.alias("size"), *alias_columns(_label_and_key(recipe))
    )
    sized = checkpoint(with_key_range(slim))
    budgets = _compute_source_budgets(
        sized.groupBy("label").agg(F.sum("size").alias("source_size")), recipe
    )
    return with_prefix_sum(
        sized,
        range_totals(sized, "label", "size").join(budgets, "label"),
        "label",
        "size",
    )


def _compute_source_budgets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Each source's `target`, and the same as whole `epochs` and a `rest`. There may be any number of sources."""
    weighed = _with_weights(sources, recipe).withColumn(
        "limit", col("source_size") * recipe.max_epochs
    )
    target = least(
        col("limit"), col("weight") * _solve_words_per_weight(weighed, recipe.budget)
    )
    targets = weighed.select("label", "source_size", target.alias("target"))
    words = "bigint(round(target))"
    size = "greatest(source_size, 1)"
    return targets.selectExpr(
        "*", f"{words} div {size} AS epochs", f"{words} % {size} AS rest"
    )


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """The sources, stored for repeated reading, each with its `weight`."""
    if isinstance(recipe.weights, Mapping):
        labels = [
            _UNNAMED if source is None else _NAMED + source for source in recipe.weights
        ]
        by_label = map_from_arrays(
            lit(labels), lit(list(map(float, recipe.weights.values())))
        )
        return checkpoint(sources).withColumn(
            "weight", zeroifnull(try_element_at(by_label, col("label")))
        )
    in_turn = lit(list(map(float, recipe.weights)))[col("turn") % len(recipe.weights)]
    return number_rows(sources, ["label"], "turn", start=0).rows.withColumn(
        "weight", in_turn
    )


def _solve_words_per_weight(weighed: DataFrame, budget: float) -> float:
    """Stop the sources that are above their `limit` and share the rest anew, until that stops no further one.

    Each pass is one aggregate. It shrinks the product of the excess and the free weight at least fourfold, so the
    passes are logarithmic in number.
    """
    level = 0.0
    while True:
        is_stopped = col("weight") * level > col("limit")
        left = F.sum("source_size") * float(budget) - zeroifnull(
            F.sum(when(is_stopped, col("limit")))
        )
        # Summed as decimals, the weights do not depend on the order in which tasks finish.
        free_weight = F.sum(
            when(~is_stopped, col("weight").cast("decimal(38,18)"))
        ).cast("double")
        [reshared] = weighed.agg(try_divide(left, free_weight)).first()
        if reshared is None or reshared <= level:
            return level
        level = reshared


def _compute_cutoffs(ordered: DataFrame) -> DataFrame:
    """For each source with words: its whole `epochs`, the `cut_key` where the next ends, and the words taken there."""
    by_key = ordered.groupBy("label", "key_range", "key", "epochs", "rest").agg(
        F.min("before").alias("before"),
        F.sum("size").alias("size"),
        count("*").alias("repeats"),
    )
    at_cut = by_key.where("before <= rest AND rest < before + size")
    return at_cut.selectExpr(
        "label",
        "epochs",
        "key AS cut_key",
        "int((rest - before) div repeats) AS cut_words",
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    through_each_word = split(
        text, f"(?<=[^{WHITESPACE}])(?=[{WHITESPACE}])", n_words + 1
    )
    return array_join(F.slice(through_each_word, 1, n_words), "")
