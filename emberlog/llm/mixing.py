"""Mix corpus sources to exact target weights without shuffling the text column.

Each document gets a pseudorandom hash key. A range sort of the keys within each source and a prefix
sum of the word counts find the key at which the source's budget is exhausted. These cutoffs, one row
per source, are all that a second scan needs to repeat, keep or drop each document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from emberlog.functions import map_lookup, zero_if_null
from emberlog.llm.columns import (
    join_lookup,
    lookup,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from emberlog.llm.prefix_sums import with_prefix_sums
from emberlog.plans.lineage import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted and null sources get `default`."""
    weight = coalesce(map_lookup(weights, "source", "map<string,double>"), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in `cycle` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(sources, [], [asc_nulls_last("source")], rank=lit(1))
        weights = lit([float(weight) for weight in cycle])
        return ranked.withColumn(
            "weight", get(weights, (col("rank") % len(cycle)).cast("int"))
        ).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """The sampling plan returned by `mix_sources`.

    Attributes:
        docs: The input documents.
        sizes: The `doc_id`, `source`, `size` and `key` of each document.
        cuts: Per source, its `source_size`, `weight` and `target`, the number of full `epochs`, the
            `cut_key` at which the final partial epoch ends, and the `cut_words` taken per row at that key.
    """

    docs: DataFrame
    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, `target`, words `taken` and `source`."""
        size = col("size")
        key = col("key")
        cut_key = col("cut_key")
        partial_words = (
            when(key < cut_key, size)
            .when(key == cut_key, least(size, "cut_words"))
            .otherwise(0)
        )
        allocated_words = (col("epochs") * size + partial_words).alias("taken")
        joined = join_lookup(
            self.sizes, _null_safe_source_key(), self.cuts.drop("source"), "source_key"
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", allocated_words, "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per sampled copy of a document, with its zero-based `epoch`.

        The text that exceeds a source's budget is truncated after the last word that fits and flagged `is_cut`.
        """
        keyed = self.docs.select(
            struct("*").alias("row"), "source", _random_key(self.seed).alias("key")
        )
        joined = join_lookup(
            keyed, _null_safe_source_key(), self.cuts.drop("source"), "source_key"
        )
        key = col("key")
        cut_key = col("cut_key")
        epochs = col("epochs")
        in_partial_epoch = (key < cut_key) | ((key == cut_key) & (col("cut_words") > 0))
        num_copies = when(in_partial_epoch, epochs + 1).otherwise(epochs).cast("int")
        exploded = joined.select(
            "*", posexplode(array_repeat(lit(True), num_copies)).alias("epoch", "copy")
        )

        words = regexp_extract_all("row.text", lit(r"\G\s*+\S++"), 0)
        cut_words = col("cut_words").cast("int")
        is_cut = when(
            (key == cut_key) & (col("epoch") == epochs), F.size(words) > cut_words
        ).otherwise(False)
        text = when(is_cut, array_join(F.slice(words, 1, cut_words), "")).otherwise(
            col("row.text")
        )
        temp_col = unique_column_name(self.docs, "_copy")
        mixed = exploded.select(
            "row.*",
            struct(text.alias("text"), "epoch", is_cut.alias("is_cut")).alias(temp_col),
        )
        return with_struct_fields(
            mixed, col(temp_col), ["text", "epoch", "is_cut"]
        ).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0
) -> Mix:
    """Allocate a budget of `scale` times the total word count to the sources in proportion to their weights.

    Words are delimited by ASCII whitespace. Each source is capped at `max_epochs` times its size,
    and the excess is redistributed to the others by weight. Each source then contributes its target
    rounded to a whole word. The result depends on `seed`, not on partitioning or row order.

    Null and empty texts have size 0, and a source with no words or zero weight contributes nothing.
    Rows with the same id and text share a key; if the cutoff falls on it, they split the remaining
    words equally, rounded down. Only `doc_id`, `text` and `source` affect sampling. Empty input
    produces an empty mix.
    """
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs must not be negative")
    size = regexp_count(text_or_empty(), lit(r"\S+")).cast("bigint")
    sizes = materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _random_key(seed).alias("key")
        )
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(weighting(sources), scale, max_epochs)

    budget = F.round("target").cast("bigint")
    source_size = greatest("source_size", lit(1))
    epochs = call_function("div", budget, source_size)
    budgets = targets.withColumns(
        {
            "source_key": _null_safe_source_key(),
            "epochs": epochs,
            "rest": budget % source_size,
        }
    )
    return Mix(docs, sizes, _with_cutoffs(budgets, sizes), seed)


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return to_json(struct("source"))


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add `target` by water-filling: min(cap, weight * level), at the level that exhausts the budget.

    Sources reach their caps in order of cap / weight. Each source yields a candidate level by
    assuming that all preceding sources are capped, and the true level is the maximum candidate.
    """
    capped = materialize(
        sources.withColumn("cap", col("source_size") * float(max_epochs))
    )
    weight, cap = col("weight"), col("cap")
    total_words, total_weight, min_weight = capped.agg(
        zero_if_null(F.sum("source_size")),
        zero_if_null(F.sum(weight)),
        zero_if_null(F.min(weight)),
    ).first()
    if min_weight < 0:
        raise ValueError("weights must not be negative")
    ordered = with_prefix_sums(
        capped.filter(weight > 0), [], [cap / weight, "source"], spent=cap, gone=weight
    )
    candidate_levels = try_divide(
        scale * total_words - col("spent"), total_weight - col("gone")
    )
    level = ordered.agg(zero_if_null(F.max(candidate_levels))).first()[0]
    return capped.withColumn("target", least(cap, weight * level)).drop("cap")


def _with_cutoffs(budgets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the cutoff at which each source's cumulative size reaches its partial-epoch budget, `rest`."""
    budget_lookup = lookup(budgets, "source_key")
    key_totals = sizes.groupBy(_null_safe_source_key().alias("source_key"), "key").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    cumulative = budget_lookup.join(
        with_prefix_sums(key_totals, ["source_key"], ["key"], before=col("words"))
    )
    remaining_words = col("rest") - col("before")
    cutoffs = cumulative.filter(
        (remaining_words > 0) & (remaining_words <= col("words"))
    ).select(
        "source_key",
        col("key").alias("cut_key"),
        call_function("div", remaining_words, col("rows")).alias("cut_words"),
    )
    return materialize(
        budget_lookup.table.join(cutoffs, "source_key", "left").drop("rest")
    )
