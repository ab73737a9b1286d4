"""Resample sources to match target mixture weights, using only DataFrame operations.

Sizes are summed per source and a token budget is allocated across sources. Each source's sampling *rate* is its target
divided by its size. A document is emitted ``floor(rate)`` times, plus once more with probability ``rate % 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import uniform
from reelhouse.operators.joins import lookup_join
from reelhouse.operators.ranking import add_running_totals
from reelhouse.storage import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def weights_from_table(weights: DataFrame) -> Weighting:
    """Build a weighting from (``source``, ``weight``) rows. Duplicates are summed; missing sources get no weight."""
    totals = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: lookup_join(sources, totals, ["source"], "left")


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Build a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns({"unnamed": F.isnull("source"), "n": F.lit(1)})
        weight_idx = (F.col("n_through") - 1) % len(weights)
        weight = F.get(
            F.array(*[F.lit(float(value)) for value in weights]), weight_idx.cast("int")
        )
        return add_running_totals(
            rank_input, [], ["unnamed", "source"], ["n"]
        ).withColumn("weight", weight)

    return assign_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by allocating ``budget`` times the total ``source_size`` by ``weight``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Every target is therefore ``min(limit, level * weight)`` for a common level. Sources saturate in
    order of ``limit / weight``, so the level is the maximum, over all prefixes of that order, of the remaining budget
    divided by the remaining weight.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * float(max_epochs)
    sources = stage(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("limit")
        ),
        "weights",
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    # Sort descending so the running weight covers the unsaturated sources, avoiding floating-point cancellation.
    weighted_sources = sources.filter("weight > 0").withColumn(
        "order", -F.col("limit") / F.col("weight")
    )
    running_totals = add_running_totals(
        weighted_sources, [], ["order", "source"], ["limit", "weight"]
    )
    remaining_budget = total_size * float(budget) - (
        F.col("limit_total") - F.col("limit_through")
    )
    level = (
        running_totals.agg(F.max(remaining_budget / F.col("weight_through"))).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * level).alias("target"),
    )


def with_copy_counts(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``size`` is a token count and defaults to the word count; null counts as 0. A null source is treated as its own
    source, and sources with no weight or no tokens get no copies. The extra copy is sampled by hashing ``seed`` and
    the id (or the text if the id is null), so duplicate rows get the same count and reruns are deterministic.
    """
    if budget < 0 or not 0 < max_epochs < float("inf"):
        raise ValueError(
            "budget must not be negative, and max_epochs must be positive and finite"
        )
    size = (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    sized_docs = docs.withColumn("size", size).drop("source_size", "target")
    sources = stage(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = compute_source_targets(weighting(sources), budget, max_epochs)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    random_value = uniform(
        seed, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    )
    return lookup_join(sized_docs, targets, ["source"]).withColumn(
        "copies", F.floor(rate) + (random_value < rate % 1).cast("bigint")
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` by emitting each row, unchanged, the number of times given by :func:`with_copy_counts`."""
    token_count = (word_count("text") if size is None else size).alias("tokens")
    wrapped_docs = docs.select(
        "doc_id", "text", "source", token_count, F.struct("*").alias("doc")
    )
    doc_copies = with_copy_counts(
        wrapped_docs, weighting, budget, max_epochs, F.col("tokens"), seed
    )
    return doc_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    ).select("doc.*")
