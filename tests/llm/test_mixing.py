import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, count, lit

from offerloom.llm.mixing import (
    mix_sources,
    repeat_documents,
    compute_source_targets,
    assign_weights_round_robin,
)
from offerloom.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import CLUSTER_LIKE_CONF, rows_of, table


def reference_targets(sizes, weights, budget_ratio, max_epochs):
    """Compute target sizes by iteratively redistributing excess budget from capped sources."""
    budget, capped = budget_ratio * sum(sizes.values()), {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("share", [0.5, 1.9, 5])
def test_source_targets_match_iterative_reference(spark, share):
    rng = random.Random(1)
    sizes = {
        f"s{i}": rng.choice([0, 10, 10, rng.randrange(10_000)]) for i in range(300)
    }
    weights = {source: rng.choice([0, 1, 2, 7]) for source in sizes}
    nonzero_weights = [(source, weight) for source, weight in weights.items() if weight]
    with settings(spark, CLUSTER_LIKE_CONF):
        targets_df = compute_source_targets(
            table(spark, "source string, source_size bigint", sizes.items()),
            table(
                spark,
                "source string, weight bigint",
                [*nonzero_weights, ("absent", 50)],
            ),
            share,
            max_epochs=2,
        )
    expected = reference_targets(sizes, weights, share, 2)
    assert dict(rows_of(targets_df, "source", "target")) == pytest.approx(expected)


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark):
    rng = random.Random(2)
    sources = [
        "",
        "B",
        "a",
        "hot",
        "\N{FULLWIDTH TILDE}",
        "\N{ELECTRIC LIGHT BULB}",
        None,
    ]
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 50)) for _ in range(600))]
    rows = [
        (n, text, rng.choice([*sources, *["hot"] * 9])) for n, text in enumerate(texts)
    ]
    docs_df = table(
        spark,
        "doc_id bigint, text string, source string",
        [*rows, (None, "no id", "a")],
    )
    docs_df = add_colliding_columns(docs_df, "size", "target", "copies")
    with settings(spark, CLUSTER_LIKE_CONF):
        weights_df = assign_weights_round_robin(docs_df, (3, 1, 2))
        mixed_df = mix_sources(docs_df, weights_df, 1.5, 2)
        assert_colliding_columns_preserved(mixed_df)

    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        assert row["size"] == len(words_of(row.text))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(
        sizes, dict(zip(sources, cycle((3, 1, 2)))), 1.5, 2
    ).items():
        source_rows, full_epochs = rows_by_source[source], target // sizes[source]
        [source_stats] = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 2),
        }
        assert abs(sum(row.copies * row["size"] for row in source_rows) - target) <= 25

    rerun_df = mix_sources(docs_df.repartition(3), weights_df, 1.5, 2)
    expected_copies = rows_of(mixed_df.filter("copies > 0"), "doc_id", "copies")
    assert (
        rows_of(repeat_documents(rerun_df).groupBy("doc_id").agg(count("epoch")))
        == expected_copies
    )


def test_sampling_is_quality_weighted_and_consistent_for_duplicates(spark):
    unique_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("s").alias("source")
    )
    docs_df = unique_df.union(unique_df).withColumn("grade", col("doc_id") % 2 * 3 + 1)
    weights_df = table(spark, "source string, weight bigint", [("s", 1)])
    mixed_df = mix_sources(docs_df, weights_df, 0.05, size=lit(1), quality=col("grade"))
    copies_by_grade = dict(rows_of(mixed_df.groupBy("grade").sum("copies")))
    assert copies_by_grade[1] + copies_by_grade[4] == 2_000
    assert copies_by_grade[4] / copies_by_grade[1] == pytest.approx(4, rel=0.25)
    assert mixed_df.select("doc_id", "copies").distinct().count() == 20_000
