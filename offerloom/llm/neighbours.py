"""Approximate nearest neighbour search by multi-index hashing.

Every vector is encoded as a binary code. The index is sharded by id, which avoids skew even if one
vector makes up a third of the table. Queries are grouped into blocks, and each block is searched
against every shard. A shard retrieves all codes within a Hamming radius, re-ranks those candidates
by exact distance, and returns its top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from offerloom.llm.binary_codes import (
    SUBSTRING_BITS,
    BinaryEncoder,
    MultiIndex,
    hamming,
)
from offerloom.llm.blocks import unpack_messages
from offerloom.llm.texts import binary_array
from offerloom.operators.skew import union_all
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize, materialize_with_metrics

DEFAULT_K = 10
CODE_BITS = 128

# Approximate row limit for the index shard and for the query block that a task holds.
ROWS_PER_TASK = 2**SUBSTRING_BITS

# Maximum sample sizes for fitting the rotation and calibrating the radius.
ROTATION_SAMPLE_ROWS = 10_000
RADIUS_SAMPLE_ROWS = 200

TARGET_RECALL = 0.98

_RESULT_SCHEMA = "query_id long, vec_id long, score double, hamming int"


@dataclass(frozen=True)
class HashIndex:
    """Indexed ``rows (vec_id, vector, code)`` and the Hamming radius for the target recall."""

    rows: DataFrame
    n_rows: int
    coder: BinaryEncoder
    radius: int
    rows_per_task: int


def build_index(
    embeddings: DataFrame,
    k: int = DEFAULT_K,
    recall: float = TARGET_RECALL,
    bits: int = CODE_BITS,
    rotation_sample_rows: int = ROTATION_SAMPLE_ROWS,
    radius_sample_rows: int = RADIUS_SAMPLE_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> HashIndex:
    """Index every valid row of ``embeddings (vec_id, embedding)``.

    The radius is calibrated by a brute-force search of sampled rows against the whole index. It is
    the smallest that covers the fraction ``recall`` of their ``k`` nearest neighbours, so it shrinks
    as the data gets denser.

    A row is invalid if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Rows are deduplicated by id, keeping
    the lexicographically smallest vector.
    """
    if bits < 1 or bits % SUBSTRING_BITS:
        raise ValueError(f"codes need a multiple of {SUBSTRING_BITS} bits: {bits}")
    vectors = materialize(_clean_embeddings(embeddings))
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    length, n_rows = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = vectors.filter(size("vector") == length)

    sample = _sample_by_hash(vectors, n_rows, rotation_sample_rows).toArrow()["vector"]
    encoder = BinaryEncoder.fit(
        _to_matrix(sample, length) if len(sample) else np.zeros((1, length)), bits
    )
    index = HashIndex(
        materialize(_with_codes(vectors, encoder)), n_rows, encoder, bits, rows_per_task
    )

    sample_queries = _sample_by_hash(index.rows, n_rows, radius_sample_rows)
    neighbours = _find_nearest_neighbours(
        index, sample_queries, radius_sample_rows, k, radius=None
    )
    radius = neighbours.agg(ceil(percentile("hamming", recall))).first()[0]
    return replace(index, radius=bits if radius is None else radius)


def search(index: HashIndex, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` matches of each valid query.

    ``score`` is the Euclidean distance in double precision; ties are broken by smaller ``vec_id``.
    A query never matches its own id. Only queries with too few results are retried with a larger
    radius, until they have ``k`` results or the radius covers the whole index.
    """
    pending, n_pending = _encode_queries(index, queries)
    radius, results = index.radius, []
    while True:
        neighbours = materialize(
            _find_nearest_neighbours(index, pending, n_pending, k, radius)
        )
        if radius >= index.coder.bits:
            break
        completed = neighbours.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        pending, metrics = materialize_with_metrics(
            pending.join(completed, "vec_id", "left_anti"), n=count("*")
        )
        if not (n_pending := metrics["n"]):
            break
        results.append(
            neighbours.join(completed.toDF("query_id"), "query_id", "left_semi")
        )
        radius += max(radius // 4, index.coder.bits // 16)
    return union_all([neighbours, *results]).select(
        "query_id", "rank", "vec_id", "score"
    )


def exact_search(index: HashIndex, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Run a brute-force search, as ground truth for measuring the recall of :func:`search`."""
    neighbours = _find_nearest_neighbours(
        index, *_encode_queries(index, queries), k, radius=None
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("vector"))


def _encode_queries(index: HashIndex, queries: DataFrame) -> tuple[DataFrame, int]:
    vectors = _clean_embeddings(queries).filter(
        size("vector") == len(index.coder.centre)
    )
    encoded, metrics = materialize_with_metrics(
        _with_codes(vectors, index.coder), n=count("*")
    )
    return encoded, metrics["n"]


def _sample_by_hash(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by id hash, filtering first to keep the sort small."""
    sample_key = pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))
    return (
        df.filter(sample_key < 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )


def _with_codes(vectors: DataFrame, encoder: BinaryEncoder) -> DataFrame:
    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes = encoder.encode(_to_matrix(batch, len(encoder.centre)))
            yield binary_array(codes, np.full(len(codes), codes.shape[1])).cast(
                pa.binary()
            )

    return vectors.withColumn("code", encode_udf("vector"))


def _find_nearest_neighbours(
    index: HashIndex, queries: DataFrame, n_queries: int, k: int, radius: int | None
) -> DataFrame:
    """Find each query's ``k`` nearest rows within ``radius``, or among all rows if it is None."""
    spark = queries.sparkSession
    n_shards = max(
        -(-index.n_rows // index.rows_per_task), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(-(-n_queries // index.rows_per_task), 1)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucket = {bucket_col: pmod(F.hash("vec_id"), lit(n_buckets))}
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        tiled = (
            df.toDF(*df.columns).withColumns(bucket).withColumn(replica_col, replica_id)
        )
        return tiled.repartition(get_shuffle_partitions(spark), "shard", "block")

    shards = assign_tiles(index.rows, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    blocks = assign_tiles(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "shard", "block"
    )
    search_tile = partial(
        _search_tile, length=len(index.coder.centre), k=k, radius=radius
    )
    candidates = shards.cogroup(blocks).applyInArrow(search_tile, _RESULT_SCHEMA)
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_tile(
    shard: pa.Table, queries: pa.Table, *, length: int, k: int, radius: int | None
) -> pa.Table:
    results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)]
    ]
    if len(shard) and len(queries):
        ids, vectors, codes = _to_numpy_columns(shard.sort_by("vec_id"), length)
        multi_index = None if radius is None else MultiIndex(codes, radius)
        for query_id, vector, code in zip(*_to_numpy_columns(queries, length)):
            rows = (
                np.arange(len(ids))
                if multi_index is None
                else multi_index.within_radius(code)
            )
            rows = rows[ids[rows] != query_id]
            distances = np.sqrt(np.square(vectors[rows] - vector).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            rows = rows[top_k]
            query_ids = np.full(len(top_k), query_id)
            results.append(
                [query_ids, ids[rows], distances[top_k], hamming(codes[rows], code)]
            )
    column_names = ["query_id", "vec_id", "score", "hamming"]
    return pa.table([np.concatenate(chunks) for chunks in zip(*results)], column_names)


def _to_numpy_columns(
    table: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = unpack_messages(table, "code", np.uint16).reshape(len(table), -1)
    return table["vec_id"].to_numpy(), _to_matrix(table["vector"], length), codes


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, length)
