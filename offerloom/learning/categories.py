"""Naive Bayes text classifier that predicts categories for v2 offers.

The model is a table with one row per word, so the vocabulary does not need to be capped. This
matters because rare words, such as product line names, are the most predictive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from offerloom.functions.text import words
from offerloom.operators.skew import lookup_join, union_all
from offerloom.sources.scratch import materialize, materialize_with_metrics

TEXT_COLUMNS = ("title", "description", "brand", "spectablecontent")

# Additive smoothing is kept small so that words seen only once still carry weight.
SMOOTHING = 0.2

# A word is common if it accounts for more than 1/N of all word occurrences. Fewer than N words can
# qualify, so their rows are broadcast, which keeps hot keys out of the shuffle.
COMMON_WORD_ONE_IN = 10_000


def predict_categories(catalog: DataFrame, held_out: Column) -> DataFrame:
    """Return ``predicted`` and ``confidence`` for uncategorized and held-out offers.

    The model is trained on all other offers. Both columns are null if the training set is empty.
    """
    offers = materialize(
        catalog.select(
            "id",
            "cluster_id",
            "category",
            words(concat_ws(" ", *TEXT_COLUMNS)).alias("words"),
            (isnotnull("category") & ~held_out).alias("trains"),
        )
    )
    train_df = offers.filter("trains")
    predict_df = offers.filter(~col("trains"))
    model, metrics = materialize_with_metrics(
        _compute_word_log_ratios(train_df), words=count("*"), uses=F.sum("uses")
    )
    is_common = col("uses") * COMMON_WORD_ONE_IN > (metrics["uses"] or 0)
    log_ratio_sums = _sum_word_log_ratios(
        predict_df, model.filter(is_common), model.filter(~is_common)
    )

    smoothed_word_count = F.sum(size("words")) + SMOOTHING * max(metrics["words"], 1)
    categories = train_df.groupBy(col("category").alias("name")).agg(
        log(count("*")).alias("prior"),
        log(SMOOTHING / smoothed_word_count).alias("per_word"),
    )

    def score_category(category: Column) -> Column:
        base_log_likelihood = coalesce("n_known", lit(0)) * category["per_word"]
        log_ratio = coalesce(try_element_at("gains", category["name"]), lit(0.0))
        score = category["prior"] + base_log_likelihood + log_ratio
        return struct(F.round(score, 9).alias("score"), category["name"].alias("name"))

    best = col("best")
    max_score = col("best.score")
    softmax_denominator = aggregate(
        "scores.score", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    return (
        predict_df.join(log_ratio_sums, "id", "left")
        .withColumn("categories", categories.agg(collect_list(struct("*"))).scalar())
        .withColumn("scores", transform("categories", score_category))
        .withColumn("best", array_max("scores"))
        .withColumns(
            {
                "predicted": best["name"],
                "confidence": try_divide(lit(1.0), softmax_denominator),
            }
        )
        .select("id", "cluster_id", "category", "predicted", "confidence")
    )


def _compute_word_log_ratios(train_df: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio against an unseen word, per observed category."""
    counts = (
        train_df.withColumn("word", explode("words"))
        .groupBy("word", "category")
        .count()
    )
    log_ratio = struct("category", log1p(col("count") / SMOOTHING).alias("gain"))
    by_word = counts.groupBy("word")
    return by_word.agg(
        collect_list(log_ratio).alias("gains"), F.sum("count").alias("uses")
    )


def _sum_word_log_ratios(
    offers: DataFrame, common_words: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Return ``(id, n_known, gains)``: in-vocabulary word count and log-ratio sums by category."""
    offer_words = offers.select("id", explode("words").alias("word"))
    offer_words = offer_words.join(broadcast(common_words), "word", "left")
    unmatched_words = offer_words.filter(isnull("gains")).select("id", "word")
    return (
        union_all([offer_words, lookup_join(unmatched_words, rare_words, ["word"])])
        .select("id", posexplode("gains").alias("place", "entry"))
        .groupBy("id", "entry.category")
        .agg(
            F.sum("entry.gain").alias("gain"),
            count_if(col("place") == 0).alias("n_known"),
        )
        .groupBy("id")
        .agg(
            F.sum("n_known").alias("n_known"),
            map_from_entries(collect_list(struct("category", "gain"))).alias("gains"),
        )
    )
