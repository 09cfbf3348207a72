"""Mix data sources to target weights, using only built-in DataFrame functions.

Each source gets a budget of words or tokens. It is first repeated for as many full epochs as fit.
The remaining budget is filled by weighted sampling without replacement (Efraimidis and Spirakis,
2006): every document gets an exponentially distributed key, divided by its quality, and those with
the smallest keys are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    ln,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)

from offerloom.llm.texts import WORD_PATTERN
from offerloom.operators.numbering import number_rows
from offerloom.operators.skew import lookup_join
from offerloom.sources.scratch import materialize, materialize_with_metrics

# Lower bound on quality, so that every document has a chance of being sampled.
MIN_QUALITY = 0.01


def word_count(text: Column | str) -> Column:
    """Count the words in a text; return 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_ratio(text: Column | str) -> Column:
    """Return the fraction of letters and whitespace, a heuristic quality score; null if empty."""
    n_non_prose_chars = length(regexp_replace(text, r"[\p{L}\s\p{M}]+", ""))
    return 1 - try_divide(n_non_prose_chars, length(text))


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = number_rows(sources, "position", ["is_null", "source"])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each document in the mix; see :func:`compute_source_targets`.

    ``size`` and ``quality`` default to :func:`word_count` and :func:`prose_ratio` of ``text``.
    Documents are never split, so a source misses its target by at most half a document. The sample
    reduces to one cutoff key per source, so the documents only need a join with a per-source table.
    Adds or replaces the columns ``size``, ``source_size``, ``target`` and ``copies``.

    A sampling key depends only on ``seed``, ``doc_id`` and the quality, so reruns are deterministic
    and duplicate rows are selected together. A null source is treated as a separate source, a null
    or negative size as 0, and a null quality as ``MIN_QUALITY``.
    """
    size = greatest(word_count("text") if size is None else size.cast("long"), lit(0))
    quality = greatest(
        prose_ratio("text") if quality is None else quality, lit(MIN_QUALITY)
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    sample_key = -ln(uniform) / nanvl(quality, lit(MIN_QUALITY))

    key_sizes = docs.select("source", sample_key.alias("key"), size.alias("size"))
    key_sizes = materialize(
        key_sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    source_sizes = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = compute_source_targets(source_sizes, weights, budget_share, max_epochs)
    targets = materialize(targets.withColumn("epochs", epochs))

    cumulative = _with_exclusive_prefix_sums(
        key_sizes, ["size"], ["key"], within=["source"]
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    cutoff_keys = (
        lookup_join(cumulative, targets, ["source"])
        .filter(col("size_before") + col("size") / 2 < remaining_budget)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    plan = materialize(lookup_join(targets, cutoff_keys, ["source"], "left"))

    keyed_docs = docs.select(
        struct("*").alias("doc"), "source", sample_key.alias("key"), size.alias("size")
    )
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    added_columns = {name: col(name) for name in ("size", "source_size", "target")}
    doc = col("doc")
    for name, value in (
        added_columns | {"copies": col("epochs") + is_sampled.cast("long")}
    ).items():
        doc = doc.withField(name, value)
    return (
        lookup_join(keyed_docs, plan, ["source"])
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows, numbered by a 1-based ``epoch``."""
    selected = mixed.filter(col("copies") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(1), "copies")))


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` to each ``(source, source_size)`` row, given ``weights (source, weight)``.

    The budget, ``budget_share`` of the total size, is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources by
    weight. A source without a positive weight gets 0; multiple weights for one source are summed.

    This is water-filling: every uncapped source gets the same *level* per unit of weight, and
    sources reach their cap in order of limit per weight. Assuming that the first k are capped gives
    a candidate level for the rest, and the true level is the maximum candidate. This avoids a loop
    over the sources.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = lookup_join(source_sizes, weights, ["source"], "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "limit": col("source_size") * max_epochs,
        }
    )
    sources, totals = materialize_with_metrics(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )

    weighted = sources.filter(col("weight") > 0).withColumn(
        "full_at", expr("limit / weight")
    )
    cumulative = _with_exclusive_prefix_sums(
        weighted, ["limit", "weight"], ["full_at", "source"]
    )
    remaining_budget = budget_share * (totals["size"] or 0) - col("limit_before")
    remaining_weight = greatest(
        (totals["weight"] or 0.0) - col("weight_before"), "weight"
    )
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    target = least(col("limit").cast("double"), level * col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _with_exclusive_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: each value column's sum over all preceding rows of the same group.

    Range partitioning spreads a large group evenly across partitions. One window runs within each
    range, and another over a group's range totals, at most one row per shuffle partition.
    """
    ranges = df.repartitionByRange(*within, *order_by).withColumn(
        "range", spark_partition_id()
    )
    ranges = materialize(ranges)
    range_keys = [*within, "range"]

    def exclusive_sum(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        running_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(column).over(running_window) - col(column)

    totals = ranges.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = [
        exclusive_sum(name, within, ["range"]).alias(f"{name}_before")
        for name in value_cols
    ]
    with_offsets = lookup_join(ranges, totals.select(*range_keys, *offsets), range_keys)
    local_sums = {
        f"{name}_before": exclusive_sum(name, range_keys, order_by)
        for name in value_cols
    }
    return with_offsets.withColumns(
        {name: col(name) + local_sum for name, local_sum in local_sums.items()}
    )
