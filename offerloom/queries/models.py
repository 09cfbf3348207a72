"""Queries that train and apply a model. Each holds out 20% of its labels for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.learning.categories import predict_categories
from offerloom.learning.clustering import cluster_offers
from offerloom.learning.logistic import is_held_out
from offerloom.learning.matching import match_pairs
from offerloom.learning.membership import (
    membership_probabilities,
    merge_with_membership,
)
from offerloom.learning.values import score_values
from offerloom.operators.alternatives import CATALOG_PREFIXES
from offerloom.sources.tables import (
    CATALOG_TABLE_NAMES,
    V1_TABLE_NAMES,
    read_table,
    read_tables,
)
from offerloom.sources.warehouse import Warehouse


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabeled and held-out v2 offers."""
    catalog = read_table(spark, data_dir, "catalog_offers")
    return predict_categories(catalog, is_held_out("cluster_id"))


def match_offer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether pairs of v2 offers are the same product, without using their cluster IDs."""
    pairs, catalog, identifiers = read_tables(
        spark, data_dir, "pair_labels", *CATALOG_TABLE_NAMES
    )
    return match_pairs(pairs, catalog, identifiers, is_held_out("pair_id"))


def cluster_catalog_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the v2 offers into products by content and return predicted and original clusters.

    Writes the offers with the predicted group as ``cluster_id``, so the table is valid merge input.
    """
    clustered = cluster_offers(
        *read_tables(spark, data_dir, *CATALOG_TABLE_NAMES, "pair_labels")
    )
    cluster_columns = {
        "given_cluster_id": col("cluster_id"),
        "cluster_id": col("group_id"),
    }
    warehouse = Warehouse.scratch(spark)
    warehouse.replace({"grouped_offers": clustered.withColumns(cluster_columns)})
    original_cluster_id = col("given_cluster_id").alias("cluster_id")
    return warehouse.read("grouped_offers").select(
        "id", original_cluster_id, "group_id", "group_size"
    )


def learn_value_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn non-uniform probabilities for conflicting names and prices from reviews."""
    offers, keys, reviews = read_tables(
        spark, data_dir, *V1_TABLE_NAMES, "value_reviews"
    )
    return score_values(offers, keys, reviews, is_held_out("cluster_id"))


def merge_with_uncertain_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the v2 offers with probabilistic cluster membership.

    Writes the tagged values, the tagged members and their shared dictionary; returns the values.
    """
    catalog, identifiers, pairs = read_tables(
        spark, data_dir, *CATALOG_TABLE_NAMES, "pair_labels"
    )
    memberships = membership_probabilities(catalog, identifiers, pairs)
    merged = merge_with_membership(
        catalog, memberships, CATALOG_PREFIXES, "membership_dict"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        {f"membership_{name}": df for name, df in merged._asdict().items()}
    )
    return warehouse.read("membership_values")
