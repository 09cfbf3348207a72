import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from offerloom.llm.binary_codes import BinaryEncoder, MultiIndex, hamming
from offerloom.llm.neighbours import build_index, exact_search, search
from offerloom.llm.queries import find_neighbours
from offerloom.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import add_colliding_columns
from tests.support import assert_same_rows, rows_of


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = [
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], 1):
            yield query_id, rank, vec_id, distance


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 13, 30, 64, 90])
def test_multi_index_returns_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    bits = rng.random(64) < 0.5
    flips = rng.random((3_000, 64)) < rng.random((3_000, 1)) ** 2
    codes = np.packbits(np.vstack([bits, bits ^ flips]), axis=1).view("<u2")
    index = MultiIndex(codes, radius)
    for code in codes[:5]:
        expected = np.flatnonzero(hamming(codes, code) <= radius)
        assert list(index.within_radius(code)) == list(expected)


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(6, 16)).repeat(50, axis=0) + rng.normal(0, 0.1, (300, 16))
    encoder = BinaryEncoder.fit(sample, 16)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16))).Q
    assert encoder.rotation.T @ encoder.rotation == pytest.approx(np.eye(16))
    centred = sample - encoder.centre
    assert (
        np.abs(centred @ encoder.rotation).sum()
        > 1.1 * np.abs(centred @ random_rotation).sum()
    )


def test_recall_and_scores_against_brute_force(spark, large_sample_dir):
    embeddings = read_table(spark, large_sample_dir, "embeddings")
    vectors = dict(rows_of(embeddings, "vec_id", "embedding"))
    expected = list(brute_force_knn(vectors, [n for n in vectors if n % 100 == 0]))
    actual = rows_of(find_neighbours(spark, large_sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        d == pytest.approx(math.dist(vectors[q], vectors[n]), 1e-12)
        for q, _, n, d in actual
    )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_duplicate_vectors_across_shards_and_blocks_break_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    vectors = {
        n: [1.0] * 8 if n % 3 == 0 else rng.integers(-9, 9, 8) / 2 for n in range(300)
    }
    rows = [(n, list(map(float, vector))) for n, vector in vectors.items()]
    embeddings = spark.createDataFrame(rows, SCHEMAS["embeddings"])
    index = build_index(embeddings, rows_per_task=32)
    duplicates_df = embeddings.filter("vec_id % 3 = 0")
    assert_same_rows(
        search(index, duplicates_df).collect(),
        brute_force_knn(vectors, range(0, 300, 3)),
    )
    exact_df = exact_search(index, embeddings.filter("vec_id < 40"), k=3)
    assert_same_rows(exact_df.collect(), brute_force_knn(vectors, range(40), k=3))


def test_search_skips_invalid_rows_and_expands_small_radius(spark):
    valid = {1: [1.0, 0.0], 2: [-1.0, 0.0], 3: [0.0, 2.0**100], 4: [1.0, 0.5]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    embeddings = spark.createDataFrame(rows, SCHEMAS["embeddings"])
    embeddings = add_colliding_columns(embeddings, "score", "rank").withColumn(
        "vector", lit(1)
    )
    index = replace(build_index(embeddings, bits=16), radius=11)
    assert_same_rows(search(index, embeddings).collect(), brute_force_knn(valid, valid))
