import random
from itertools import groupby

from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from offerloom.operators import numbering
from offerloom.operators.keys import compute_batch_boundaries, take_first_lines
from offerloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, lines, rows_of, table


def test_row_numbers_follow_sort_order_within_each_group(spark):
    rng = random.Random(3)
    keys = [rng.choice([7, 7, rng.getrandbits(63)]) for _ in range(900)]
    rows = [(rng.choice("aab"), key, str(index)) for index, key in enumerate(keys)]
    expected = [
        (*row, row_number)
        for _, group in groupby(sorted(rows), key=lambda row: row[0])
        for row_number, row in enumerate(group, 1)
    ]
    df = table(spark, "scope string, key bigint, text string", rows)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            rows_of(numbering.number_rows(df, "n", ["key", "text"], ["scope"]))
            == expected
        )


def test_number_rows_distributes_hot_key_across_tasks(spark):
    df = spark.range(8000).withColumn("key", lit(7))
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df = numbering.number_rows(df, "n", ["key", "id"])
    assert len(numbered_df.inputFiles()) == 8
    assert numbered_df.filter(col("n") != col("id") + 1).isEmpty()


def test_row_numbers_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(0, 300, 3, numPartitions=4).mapInArrow(
        fail_first_attempt, "id long"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df = numbering.number_rows(flaky_df, "n", ["id"])
    assert rows_of(numbered_df) == [(3 * index, index + 1) for index in range(100)]


def test_renumber_rows_is_consecutive_across_blocks(spark):
    block_size = numbering.POSITIONS_PER_BLOCK
    positions = [1, 5, block_size - 1, block_size, block_size + 1, 9 * block_size]
    df = table(
        spark, "scope string, at bigint", [(s, pos) for s in "ab" for pos in positions]
    )
    assert rows_of(numbering.renumber_rows(df, "n", "at", ["scope"])) == [
        (scope, pos, row_number)
        for scope in "ab"
        for row_number, pos in enumerate(positions, 1)
    ]


def test_ties_share_a_rank(spark):
    df = table(spark, "n bigint", [(5,), (9,), (5,), (2,), (9,), (9,)])
    ranks = rows_of(numbering.rank_by_count(df, "n", "rank").distinct())
    assert ranks == [(2, 6), (5, 4), (9, 1)]


def test_take_first_lines_handles_contiguous_and_sparse_line_numbers(spark):
    for step in (1, 10**12):
        lines_df = lines(spark, [""] * 6, first=-2, step=step)
        line_numbers = rows_of(lines_df, "line_no")
        for limit in (0, 4, 6, 7, None):
            assert (
                rows_of(take_first_lines(lines_df, limit), "line_no")
                == line_numbers[:limit]
            )


def test_batch_boundaries_use_row_counts_not_line_numbers(spark):
    assert compute_batch_boundaries(lines(spark, [""] * 7, first=10, step=10), 3) == [
        30,
        60,
        70,
    ]
