import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, pmod, when

from offerloom.learning.categories import predict_categories
from offerloom.learning.clustering import cluster_offers
from offerloom.learning.logistic import LogisticModel, is_held_out
from offerloom.learning.matching import match_pairs
from offerloom.learning.membership import (
    membership_probabilities,
    merge_with_membership,
)
from offerloom.learning.values import score_values
from offerloom.operators.alternatives import (
    CATALOG_PREFIXES,
    VALUE_KEY,
    uncertain_values,
)
from offerloom.queries import models
from offerloom.queries.worlds import CONDITIONED_VALUES_SQL
from offerloom.sources.tables import (
    CATALOG_TABLE_NAMES,
    V1_TABLE_NAMES,
    read_table,
    read_tables,
)
from tests.support import assert_same_rows, rows_of, fetch_sql_rows, table

SCORED_OFFERS_SQL = """
SELECT id, cluster_id, category FROM catalog_offers WHERE category IS NULL OR cluster_id % 5 = 0
"""
SCORED_PAIRS_SQL = """
FROM pair_labels WHERE (is_match IS NULL OR pair_id % 5 = 0)
    AND left_id IN (SELECT id FROM catalog_offers) AND right_id IN (SELECT id FROM catalog_offers)
"""
SCORED_VALUES_SQL = f"""
SELECT attr, cluster_id, val, verdict FROM ({CONDITIONED_VALUES_SQL}) WHERE prior < 1
"""


def parametrize_datasets(small, large):
    """Parametrize by dataset and minimum holdout score (none for edge-case and empty data)."""
    cases = {
        "sample_dir": small,
        "large_sample_dir": large,
        "odd_dir": None,
        "empty_dir": None,
    }
    return pytest.mark.parametrize("data, least", cases.items())


def flip_held_out_labels(df, label_col, key_col):
    return df.withColumn(label_col, col(label_col) != is_held_out(key_col))


@parametrize_datasets(small=0.25, large=0.65)
def test_category_accuracy(spark, request, data, least):
    data_dir = request.getfixturevalue(data)
    rows = models.predict_category(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(data_dir, SCORED_OFFERS_SQL)
    )
    assert all(row.predicted is not None and 0 <= row.confidence <= 1 for row in rows)
    if least:
        is_correct = [
            row.predicted == row.category for row in rows if row.category is not None
        ]
        assert sum(is_correct) / len(is_correct) >= least


def test_held_out_categories_do_not_leak_into_training(spark, odd_dir):
    catalog = read_table(spark, odd_dir, "catalog_offers")
    held_out = is_held_out("cluster_id")
    relabeled = catalog.withColumn(
        "category", when(held_out, "Leak").otherwise(col("category"))
    )
    results = [
        predict_categories(df, held_out).drop("category") for df in (catalog, relabeled)
    ]
    assert_same_rows(*map(rows_of, results))


def test_predicts_categories_from_rare_words_in_large_vocabulary(spark):
    n_words = 150_000
    null_string = lit(None).cast("string")
    word_id = col("id") % n_words
    catalog = spark.range(2 * n_words).withColumns(
        {
            "cluster_id": word_id,
            "category": concat(lit("kind"), pmod(F.hash(word_id), 16)),
            "title": concat(lit("the new line"), word_id),
            **dict.fromkeys(["description", "brand", "spectablecontent"], null_string),
        }
    )
    predicted = predict_categories(catalog, col("id") >= n_words)
    assert predicted.filter("predicted = category").count() == n_words


def test_fit_raises_when_model_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("offerloom.learning.logistic.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        LogisticModel.fit(
            spark.range(20).withColumn("late", col("id") > 7), ["id"], "late"
        )


def test_category_prediction_without_training_data_or_text(spark):
    catalog = table(spark, "catalog_offers", [(1, 1, "Home"), (2, 5, None)])
    assert rows_of(predict_categories(catalog, lit(False))) == [
        (2, 5, None, "Home", 1.0)
    ]
    untrained = predict_categories(catalog, lit(True))
    assert rows_of(untrained, "predicted", "confidence") == [(None, None)] * 2


@parametrize_datasets(small=0.7, large=0.8)
def test_match_f1_score(spark, request, data, least):
    data_dir = request.getfixturevalue(data)
    rows = models.match_offer_pairs(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], fetch_sql_rows(data_dir, SCORED_PAIRS_SQL)
    )
    assert all(0 <= row.match_prob <= 1 for row in rows)
    assert all(row.predicted == (row.match_prob >= 0.5) for row in rows)
    if least:
        labeled = [row for row in rows if row.is_match is not None]
        true_positives = sum(row.predicted and row.is_match for row in labeled)
        f1 = 2 * true_positives / sum(row.predicted + row.is_match for row in labeled)
        assert f1 >= least


def test_matching_is_symmetric_and_ignores_cluster_ids_and_held_out_labels(
    spark, odd_dir
):
    pairs, catalog, identifiers = read_tables(
        spark, odd_dir, "pair_labels", *CATALOG_TABLE_NAMES
    )
    swapped = pairs.withColumns(
        {"left_id": col("right_id"), "right_id": col("left_id")}
    )
    held_out = is_held_out("pair_id")
    inputs = [
        (pairs, catalog),
        (
            flip_held_out_labels(swapped, "is_match", "pair_id"),
            catalog.drop("cluster_id"),
        ),
    ]
    baseline, perturbed = (
        dict(rows_of(match_pairs(*dfs, identifiers, held_out), "pair_id", "match_prob"))
        for dfs in inputs
    )
    assert baseline == pytest.approx(perturbed, abs=1e-6)


@parametrize_datasets(small=(0.75, 0.85), large=(0.75, 0.85))
def test_clustering_bcubed_precision_and_recall(spark, request, data, least):
    data_dir = request.getfixturevalue(data)
    pdf = models.cluster_catalog_offers(spark, data_dir).toPandas()
    ground_truth = fetch_sql_rows(data_dir, "SELECT id, cluster_id FROM catalog_offers")
    assert_same_rows(zip(pdf["id"], pdf["cluster_id"]), ground_truth)
    groups = pdf.groupby("group_id")["id"]
    assert list(pdf["group_id"]) == list(groups.transform("min"))
    assert list(pdf["group_size"]) == list(groups.transform("size"))
    if least:
        overlap = pdf.groupby(["group_id", "cluster_id"])["id"].transform("size")
        cluster_size = pdf.groupby("cluster_id")["id"].transform("size")
        assert (overlap / pdf["group_size"]).mean() >= least[0]
        assert (overlap / cluster_size).mean() >= least[1]


def test_match_label_alone_does_not_cluster_offers(spark):
    catalog = table(spark, "catalog_offers", [(1, 7), (2, 7)]).drop("cluster_id")
    labels = table(spark, "pair_labels", [(1, 1, 2, True)])
    clustered = cluster_offers(catalog, table(spark, "catalog_identifiers", []), labels)
    assert rows_of(clustered, "id", "group_id", "group_size") == [(1, 1, 1), (2, 2, 1)]


def test_duplicates_cluster_despite_more_detailed_offer_in_same_blocks(spark):
    # The products and brands are synthetic.
    lamp = ("Amber desk lamp", "Lumo")
    cover = ("Spare cover for any amber desk lamp", "Tarpa")
    mug = ("Steel travel mug", "Kupa")
    brush = ("Soft brush to clean a steel travel mug", "Skrub")
    offers = enumerate([lamp, lamp, cover, mug, mug, brush], 1)
    rows = [
        (offer_id, None, None, title, None, brand)
        for offer_id, (title, brand) in offers
    ]
    catalog = table(spark, "catalog_offers", rows)
    labels = table(
        spark, "pair_labels", [(1, 4, 5, True), (2, 4, 6, False), (3, 5, 6, False)]
    )
    clustered = cluster_offers(catalog, table(spark, "catalog_identifiers", []), labels)
    assert rows_of(clustered, "id", "group_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
    ]


@parametrize_datasets(small=0.6, large=0.7)
def test_value_score_roc_auc(spark, request, data, least):
    data_dir = request.getfixturevalue(data)
    scored = models.learn_value_probabilities(spark, data_dir)
    assert_same_rows(
        rows_of(scored, *scored.columns[:4]),
        fetch_sql_rows(data_dir, SCORED_VALUES_SQL),
    )
    pdf = scored.toPandas()
    assert pdf["score"].between(0, 1, inclusive="right").all()
    totals = pdf.groupby(["attr", "cluster_id"])["score"].transform("sum")
    assert list(pdf["prob"]) == pytest.approx(list(pdf["score"] / totals))
    if least:
        labeled = pdf[(pdf["cluster_id"] % 5 == 0) & pdf["verdict"].notna()]
        ranks = labeled["score"].rank()[labeled["verdict"].astype(bool)]
        area_under_roc = (ranks.mean() - (len(ranks) + 1) / 2) / (
            len(labeled) - len(ranks)
        )
        assert area_under_roc >= least


def test_held_out_reviews_do_not_leak_into_training(spark, odd_dir):
    offers, keys, reviews = read_tables(
        spark, odd_dir, *V1_TABLE_NAMES, "value_reviews"
    )
    baseline, perturbed = (
        [
            row[-2]
            for row in rows_of(
                score_values(offers, keys, df, is_held_out("cluster_id"))
            )
        ]
        for df in (reviews, flip_held_out_labels(reviews, "is_correct", "cluster_id"))
    )
    assert baseline == pytest.approx(perturbed, abs=1e-6)


@pytest.mark.parametrize("belongs", ["true", "id % 3 <> 0"])
def test_binary_memberships_match_unweighted_merge_of_members(spark, odd_dir, belongs):
    catalog = read_table(spark, odd_dir, "catalog_offers")
    memberships = catalog.select(
        "id", expr(belongs).cast("double").alias("member_prob")
    )
    merged = merge_with_membership(catalog, memberships, CATALOG_PREFIXES, "d")
    expected = uncertain_values(catalog.filter(belongs), CATALOG_PREFIXES)
    assert_same_rows(
        rows_of(merged.values, *VALUE_KEY, "sentence", "prob"),
        rows_of(expected, *VALUE_KEY, "sentence", 1 / col("cnt")),
    )


def test_misassigned_offers_get_low_membership_probability(spark, sample_dir):
    catalog, identifiers, pairs = read_tables(
        spark, sample_dir, *CATALOG_TABLE_NAMES, "pair_labels"
    )
    [(largest_cluster,)] = fetch_sql_rows(
        sample_dir, "SELECT mode(cluster_id) FROM catalog_offers"
    )
    candidates_sql = f"SELECT max(id) FROM catalog_offers WHERE cluster_id <> {largest_cluster} GROUP BY cluster_id"
    moved_ids = {
        offer_id
        for (offer_id,) in sorted(fetch_sql_rows(sample_dir, candidates_sql))[:30]
    }
    noisy_cluster_id = when(col("id").isin(moved_ids), largest_cluster).otherwise(
        col("cluster_id")
    )
    actual = membership_probabilities(
        catalog.withColumn("cluster_id", noisy_cluster_id), identifiers, pairs
    )
    means = dict(rows_of(actual.groupBy(col("id").isin(moved_ids)).avg("member_prob")))
    assert means[True] < 0.2 and means[False] > 0.7


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_membership_merge_preserves_all_non_null_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    values = models.merge_with_uncertain_membership(spark, data_dir)
    unpivot_sql = "FROM catalog_offers UNPIVOT (val FOR attr IN (title, brand, price))"
    expected = fetch_sql_rows(
        data_dir, f"SELECT attr, cluster_id, val, count(*) {unpivot_sql} GROUP BY ALL"
    )
    assert_same_rows(rows_of(values, *VALUE_KEY, "n_offers"), expected)
    totals = values.groupBy("attr", "cluster_id").agg(F.max("backing"), F.sum("prob"))
    assert all(
        max_support - 1e-9 <= total <= 1 + 1e-9
        for *_, max_support, total in rows_of(totals)
    )
