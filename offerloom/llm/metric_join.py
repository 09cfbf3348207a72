"""An exact set-similarity self-join in the metric space of the Jaccard distance.

Two sets are *linked* if their distance is at most ``max_distance``, 1 minus the similarity
threshold. The join recursively partitions *regions* of sets, following Silva and Reed, "Exploiting
MapReduce-based similarity joins" (SIGMOD 2012):

1. Pivots partition each region into Voronoi cells: a set's *home cell* is that of its nearest
   pivot.
2. If two linked sets have different home cells, then by the triangle inequality each is at most
   ``2 * max_distance`` farther from the other's pivot than from its own. So a set within that
   *window* of a lower-numbered cell is replicated to it (and tagged ``guests``).
3. Sets within ``max_distance / 2`` of their pivot form its *core*. By the same inequality they are
   all linked, so a cluster of a million near-duplicates needs no pairwise comparisons.
4. Large cells become regions and are split again. In the remaining cells, including large ones that
   the pivots failed to shrink, pending pairs are compared exactly, in tiles of bounded size.

A *member* is a set in a region: ``(region, region_size, node, doc_id, copies, n_shingles, shingles,
met)``. Two members that share a tag in ``met`` are already handled elsewhere, so every link is
counted exactly once.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_min,
    array_position,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerloom.llm.arrays import segment_ids
from offerloom.operators.skew import lookup_join, union_all, add_group_aggregates
from offerloom.session import get_shuffle_partitions
from offerloom.sources.scratch import materialize, materialize_with_metrics

# Number of members sampled per region to compute its pivots.
SAMPLE_SIZE = 16

# A member's load is its shingle count plus this overhead, which limits the short sets per tile.
MEMBER_OVERHEAD = 512
MAX_TILE_LOAD = 1024 * MEMBER_OVERHEAD

# Cells are split again only if together they hold at most this fraction of their region's pairs.
# This stops the recursion immediately when windows overlap so much that splitting saves no work.
MAX_PAIR_SHARE = 0.9

# Cell 0 has no pivot. It holds outliers at least this multiple of max_distance from every pivot.
OUTER_RADIUS_MULTIPLIER = 4

_EPSILON = 1e-9
_COLUMN_BATCH_SIZE = 4096
_LINK_SCHEMA = "node long, doc_id long, n_links long, linked_id long"


def join_regions(
    members: DataFrame, threshold: Fraction, tile_load: int = MAX_TILE_LOAD
) -> DataFrame:
    """Return ``(node, doc_id, n_links, linked_id)`` for the links within each region.

    A node may have several rows. Its ``n_links`` sum to the total ``copies`` of all sets linked to
    it, and the edges ``(doc_id, linked_id)`` form the same connected components as the links.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    links = []
    while True:
        members = materialize(members)
        cells = materialize(
            _split(members, _select_pivots(members, threshold), threshold)
        )
        cell_plan, metrics = materialize_with_metrics(
            _plan_cells(cells, tile_load), splits=count_if("splits")
        )
        planned = lookup_join(
            cells.drop("is_core", "region_size"), cell_plan, ["region"]
        )
        tiles = _in_tiles(planned.filter(~col("splits")), tile_load)
        links += [
            _core_links(cells.filter("is_core")),
            tiles.applyInArrow(join_tile, _LINK_SCHEMA),
        ]
        if not metrics["splits"]:
            return union_all(links)
        members = planned.filter("splits").withColumnRenamed("size", "region_size")
        members = members.select(*cells.drop("is_core").columns)


def find_pending_regions(members: DataFrame) -> DataFrame:
    """Return the regions that still have pairs to compare, with their ``size`` and ``load``.

    ``settled_tag`` is the tag whose members have the largest total load, ``settled_load``. Those
    members need not be compared with each other.
    """
    # Append a null tag to aggregate over the whole region as well.
    tags = explode(array_append("met", lit(None).cast("string"))).alias("tag")
    tagged = members.select("region", "region_size", "n_shingles", tags)
    by_tag = tagged.groupBy("region", "region_size", "tag").agg(
        F.count("*").alias("size"),
        F.sum(col("n_shingles") + MEMBER_OVERHEAD).alias("load"),
    )
    tagged_load = when(col("tag").isNotNull(), col("load")).otherwise(0)
    settled = struct(tagged_load.alias("settled_load"), col("tag").alias("settled_tag"))
    regions = by_tag.groupBy("region", "region_size").agg(
        F.max("size").alias("size"),
        F.max("load").alias("load"),
        F.max(settled).alias("settled"),
    )
    regions = regions.select("*", "settled.*").drop("settled")
    return regions.filter((col("size") > 1) & (col("load") > col("settled_load")))


def _plan_cells(cells: DataFrame, tile_load: int) -> DataFrame:
    """Apply :func:`find_pending_regions` to the cells; ``splits`` flags those to split again."""
    parent_window = Window.partitionBy(regexp_replace("region", r"/\d+$", ""))
    pair_share = F.sum((col("size") / col("region_size")) ** 2).over(parent_window)
    should_split = (col("load") > tile_load) & (pair_share <= MAX_PAIR_SHARE)
    return (
        find_pending_regions(cells)
        .withColumn("splits", should_split)
        .drop("region_size")
    )


def _select_pivots(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(region, pivots)``, computed from a sample taken before the shuffle."""
    sample_key = pmod(xxhash64("region", "node"), col("region_size"))
    sample_rank = row_number().over(
        Window.partitionBy("region").orderBy(sample_key, "node")
    )
    samples = (
        members.filter(sample_key < 2 * SAMPLE_SIZE)
        .select("region", sample_rank.alias("draw"), "shingles")
        .filter(col("draw") <= SAMPLE_SIZE)
        .groupBy("region")
        .agg(
            sort_array(collect_list(struct("draw", "shingles")))["shingles"].alias(
                "sets"
            )
        )
    )

    @arrow_udf("array<array<long>>")
    def centroids_udf(region_samples: pa.Array) -> pa.Array:
        centroids = [
            _compute_centroids(sample.values, float(1 - threshold))
            for sample in region_samples
        ]
        return pa.array(centroids, pa.list_(pa.list_(pa.int64())))

    return samples.select("region", centroids_udf("sets").alias("pivots"))


def _compute_centroids(sample: pa.Array, max_distance: float) -> list[np.ndarray]:
    """Greedily cluster the sample within ``2 * max_distance`` and return one pivot per cluster.

    A pivot consists of the shingles found in a majority of its cluster's sets. It is closer to a
    group of near-duplicates than any single one of them is, so its core is larger.
    """
    sizes = sample.value_lengths().to_numpy()
    all_rows = np.arange(len(sample))
    intersections = _intersection_sizes(sample, all_rows, all_rows)
    is_near = intersections >= (1 - 2 * max_distance) * (
        sizes[:, None] + sizes - intersections
    )
    pivots = []
    is_unassigned = np.ones(len(sample), bool)
    while is_unassigned.any():
        in_cluster = is_near[is_unassigned.argmax()] & is_unassigned
        shingles, counts = np.unique(
            sample.filter(in_cluster).flatten(), return_counts=True
        )
        pivots.append(shingles[2 * counts > in_cluster.sum()])
        is_unassigned &= ~in_cluster
    return pivots


def _split(members: DataFrame, pivots: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each member to its home cell and replicate it to earlier cells within its window."""
    max_distance = float(1 - threshold)

    def jaccard_distance(pivot: Column) -> Column:
        total_size = col("n_shingles") + size(pivot)
        return 2 - total_size / size(array_union("shingles", pivot))

    outer_radius = array(lit(OUTER_RADIUS_MULTIPLIER * max_distance))
    distances = coalesce(
        concat(outer_radius, transform("pivots", jaccard_distance)), outer_radius
    )
    with_distances = lookup_join(members, pivots, ["region"], "left").withColumn(
        "distances", distances
    )
    nearest_distance = array_min("distances")
    home_cell = array_position("distances", nearest_distance) - 1
    assigned = with_distances.select(
        *members.columns,
        nearest_distance.alias("least"),
        home_cell.alias("home"),
        posexplode("distances").alias("cell", "distance"),
    ).filter(
        (col("cell") <= col("home"))
        & (col("distance") - col("least") <= 2 * max_distance + _EPSILON)
    )

    cell_path = concat_ws("/", "region", "cell")
    is_replica = col("cell") < col("home")
    is_near_pivot = (col("cell") > 0) & (col("distance") <= max_distance / 2 - _EPSILON)
    is_core = ~is_replica & is_near_pivot & (size("met") == 0)
    tag = concat(cell_path, when(is_replica, " guests").when(is_core, " core"))
    tags = array_compact(array_append("met", tag))
    tagged = assigned.withColumns(
        {"region": cell_path, "met": tags, "is_core": is_core}
    )
    return tagged.select(*members.columns, "is_core")


def _core_links(cores: DataFrame) -> DataFrame:
    cores = cores.select("region", "node", "doc_id", "copies")
    totals = add_group_aggregates(
        cores, ["region"], total=F.sum("copies"), linked_id=F.min("doc_id")
    )
    n_links = col("total") - col("copies")
    return totals.select("node", "doc_id", n_links.alias("n_links"), "linked_id")


def _in_tiles(members: DataFrame, tile_load: int) -> GroupedData:
    """Hash each region's members into blocks and group by the block pairs that need comparing.

    A small region is a single block. In a large one, members with ``settled_tag`` go into separate
    blocks, which are paired only with the pending blocks.
    """
    is_large = col("load") > tile_load
    settled_load = when(is_large, col("settled_load")).otherwise(0)
    n_pending = ceil((col("load") - settled_load) / tile_load)
    n_settled = ceil(settled_load / tile_load)
    is_settled = is_large & array_contains("met", col("settled_tag"))
    node_hash = xxhash64("node")
    block = when(is_settled, n_pending + pmod(node_hash, n_settled)).otherwise(
        pmod(node_hash, n_pending)
    )
    n_partners = when(is_settled, n_pending).otherwise(n_pending + n_settled)
    tiled = members.select(
        *("region", "node", "doc_id", "copies", "shingles", "met"),
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_keys = ["region", "low", "high"]
    return tiled.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    ).groupBy(*tile_keys)


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("doc_id").combine_chunks().to_batches()[0]
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    intersections = _intersection_sizes(tile["shingles"], left, right)
    unions = sizes[left, None] + sizes[right] - intersections
    is_link = intersections * threshold.denominator >= unions * threshold.numerator
    rows, columns = np.nonzero(
        is_link & (_intersection_sizes(tile["met"], left, right) == 0)
    )
    a, b = left[rows], right[columns]
    is_canonical_pair = (a < b) | (blocks[a] != blocks[b])
    a, b = a[is_canonical_pair], b[is_canonical_pair]

    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    links = {
        "node": tile["node"],
        "doc_id": tile["doc_id"],
        "n_links": n_links.astype(np.int64),
        "linked_id": tile["doc_id"].take(_connected_component_labels(a, b, len(tile))),
    }
    return pa.table(links).filter(n_links > 0)


def _intersection_sizes(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every ``left`` and ``right`` set pair by matrix product."""
    sizes = sets.value_lengths().to_numpy()
    element_ids = pc.dictionary_encode(sets.flatten()).indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[element_ids]
    set_ids = segment_ids(sizes)
    n_columns = is_shared.sum()
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sizes), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return np.where(left[:, None] == right, sizes[right], intersections)


def _connected_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each row with the smallest row index in its component, given the edges ``(a, b)``."""
    labels = np.arange(count)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
