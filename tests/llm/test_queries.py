import pytest

from offerloom.llm import queries
from offerloom.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, run_duckdb_query, write_tables
from tests.support import assert_same_rows, recorded_plans

SQL_BY_QUERY = {
    queries.dedup_lines: queries.KEPT_LINES_SQL,
    queries.dedup_passages: queries.KEPT_WORDS_SQL,
    queries.group_near_duplicates: queries.NEAR_DUPLICATE_GROUPS_SQL,
}
COLUMNS_BY_QUERY = {
    queries.judge_quality: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "base_failed kept probability",
    queries.classify_quality: "doc_id held_out score predicted",
    queries.judge_urls: "page_id host path rule verdict inherited_rule",
    queries.mix_documents: "doc_id size source_size target taken source copies",
    queries.encode_documents: "doc_id ids n_tokens round_trips",
    queries.dedup_lines: "doc_id n_lines n_dropped kept_sha256",
    queries.find_neighbours: "query_id rank vec_id score",
    queries.dedup_passages: "doc_id n_words n_removed kept_sha256",
    queries.extract_articles: "page_id url text n_chars",
    queries.group_near_duplicates: "doc_id n_shingles component_id n_links",
}


def parametrize_queries(query_functions):
    return pytest.mark.parametrize(
        "query", query_functions, ids=lambda query: query.__name__
    )


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.fixture(scope="module")
def sample_and_odd_dir(spark, sample_dir, tmp_path_factory):
    edge_case_rows = [
        (-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS * 10, 1)
    ]
    rows = [*read_table(spark, sample_dir, "documents").collect(), *edge_case_rows]
    return write_tables(
        spark, tmp_path_factory.mktemp("sample_and_odd"), documents=rows
    )


@parametrize_queries(SQL_BY_QUERY)
def test_matches_reference_sql(spark, sample_and_odd_dir, query):
    docs = read_table(spark, sample_and_odd_dir, "documents")
    expected = run_duckdb_query(docs, SQL_BY_QUERY[query])
    assert_same_rows(query(spark, sample_and_odd_dir).collect(), expected)


@parametrize_queries(COLUMNS_BY_QUERY)
def test_empty_tables_produce_empty_result(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert result.columns == COLUMNS_BY_QUERY[query].split()
    assert result.collect() == []


@parametrize_queries([queries.judge_urls, queries.mix_documents])
def test_plans_have_no_python_operators_or_cross_joins(
    spark, sample_dir, tmp_path, query
):
    with recorded_plans() as plans:
        query(spark, sample_dir).write.parquet(str(tmp_path / "result"))
    forbidden_nodes = ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
    assert len(plans) > 1 and not [
        node for node in forbidden_nodes if node in "".join(plans)
    ]
