"""Compare query results with their reference SQL, executed in DuckDB."""

import pytest

from offerloom.queries import (
    audits,
    deliveries,
    dictionaries,
    links,
    loads,
    merges,
    worlds,
)
from offerloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

SQL_BY_QUERY = {
    deliveries.validate_lines_v1: deliveries.REJECTED_V1_LINES_SQL,
    deliveries.validate_lines_v2: deliveries.REJECTED_V2_LINES_SQL,
    deliveries.check_primary_keys: deliveries.DUPLICATE_KEYS_SQL,
    deliveries.profile_line_fields: deliveries.FIELD_TYPES_SQL,
    deliveries.rank_properties: deliveries.PROPERTY_USAGE_SQL,
    deliveries.compare_crawls: deliveries.CHANGED_OFFERS_SQL,
    deliveries.widen_properties: deliveries.WIDE_PROPERTIES_SQL,
    deliveries.assign_keys: deliveries.ASSIGNED_KEYS_SQL,
    deliveries.attach_keys: deliveries.KEYED_OFFERS_SQL,
    deliveries.project_offers_v2: deliveries.DELIVERED_V2_OFFERS_SQL,
    deliveries.explode_identifiers: deliveries.DELIVERED_IDENTIFIERS_SQL,
    loads.load_identifiers_v2: loads.LOADED_IDENTIFIERS_SQL,
    loads.load_chosen_properties: loads.SELECTED_PROPERTIES_SQL,
    loads.load_first_lines: loads.CAPPED_LOADS_SQL,
    loads.resume_load_v1: loads.RESUMED_KEYS_SQL,
    loads.append_crawl_v1: loads.APPENDED_KEYS_SQL,
    loads.upsert_catalog_v2: loads.UPSERTED_OFFERS_SQL,
    merges.merge_offers: merges.MERGED_OFFERS_SQL,
    merges.merge_below_cluster_bound: merges.MERGE_PREVIEW_SQL,
    merges.merge_catalog_v2: merges.MERGED_CATALOG_SQL,
    merges.refresh_merge: merges.CHANGED_RECORDS_SQL,
    merges.merge_attribute_values: merges.TAGGED_VALUES_SQL,
    merges.merge_variables: merges.VARIABLES_SQL,
    merges.merge_all_properties: merges.FACTORED_ALTERNATIVES_SQL,
    merges.merge_weighted_by_offers: merges.WEIGHTED_VALUES_SQL,
    merges.merge_observed_records: merges.OBSERVED_RECORDS_SQL,
    merges.merge_spec_pairs: merges.SPECIFICATION_ALTERNATIVES_SQL,
    merges.merge_size_guard: merges.OVERSIZED_CLUSTERS_SQL,
    merges.present_values: merges.NON_NULL_VALUES_SQL,
    merges.distinct_values: merges.DISTINCT_VALUES_SQL,
    merges.conflict_counts: merges.CONFLICT_COUNTS_SQL,
    merges.number_values: merges.NUMBERED_VALUES_SQL,
    merges.number_alternatives: merges.NUMBERED_ALTERNATIVES_SQL,
    merges.conflicting_values: merges.DISPUTED_VALUES_SQL,
    dictionaries.merge_dictionary: dictionaries.UNIFORM_DICTIONARY_SQL,
    dictionaries.list_dictionary: dictionaries.DICTIONARY_ENTRIES_SQL,
    dictionaries.export_dictionary_text: dictionaries.DICTIONARY_TEXT_SQL,
    dictionaries.add_dictionary_texts: dictionaries.STORED_DEFINITIONS_SQL,
    dictionaries.print_added_dictionaries: dictionaries.FORMATTED_DICTIONARIES_SQL,
    dictionaries.list_dictionary_entries: dictionaries.TEXT_SEGMENTS_SQL,
    dictionaries.check_dictionaries: dictionaries.INVALID_VARIABLES_SQL,
    dictionaries.check_sentences: dictionaries.INVALID_SENTENCES_SQL,
    dictionaries.join_tagged_values: dictionaries.JOINED_TAGGED_VALUES_SQL,
    worlds.merged_row_probabilities: worlds.RECORD_PROBABILITIES_SQL,
    worlds.most_likely_records: worlds.TOP_RECORDS_SQL,
    worlds.expected_prices: worlds.PRICE_EXPECTATIONS_SQL,
    worlds.search_uncertain_offers: worlds.SEARCH_MATCHES_SQL,
    worlds.name_existence_probability: worlds.NAME_EXISTENCE_SQL,
    worlds.rank_uncertain_clusters: worlds.UNCERTAINTY_RANKING_SQL,
    worlds.condition_on_reviews: worlds.CONDITIONED_VALUES_SQL,
    worlds.weigh_prices_by_shop_trust: worlds.TRUSTED_PRICES_SQL,
    audits.repeated_nodes: audits.DUPLICATE_NODES_SQL,
    audits.audit_repeated_nodes: audits.RANKED_NODES_SQL,
    audits.url_style_nodes: audits.URL_STYLE_KEYS_SQL,
    audits.audit_url_style_nodes: audits.URL_STYLE_REPORT_SQL,
    audits.audit_nodes_across_clusters: audits.NODES_ACROSS_CLUSTERS_SQL,
    audits.check_not_null: audits.OFFERS_WITH_NULL_KEYS_SQL,
    audits.check_unique: audits.DUPLICATE_OFFER_KEYS_SQL,
    audits.audit_repeated_offers: audits.DUPLICATE_OFFERS_SQL,
    audits.audit_shared_identifiers: audits.SHARED_IDENTIFIERS_SQL,
    audits.check_references: audits.BROKEN_REFERENCES_SQL,
    audits.profile_property_conflicts: audits.PROPERTY_CONFLICTS_SQL,
    audits.cluster_size_distribution: audits.CLUSTER_SIZES_SQL,
    audits.profile_shops: audits.SHOP_PROFILE_SQL,
    links.link_clusters_by_identifier: links.IDENTIFIER_GROUPS_SQL,
    links.remerge_clusters_linked_by_node: links.REMERGED_GROUPS_SQL,
    links.link_layouts: links.LAYOUT_LINKS_SQL,
    links.find_split_clusters: links.SIMILAR_CLUSTERS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_edge_cases_across_partitions(spark, odd_dir, query):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])
