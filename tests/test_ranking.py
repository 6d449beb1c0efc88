"""Check that distributed rankings match the equivalent window functions over each full group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ranking
from tallyhouse.session import session_conf
from tests.helpers import LARGE_DATA_CONF, collect_sorted_rows


@pytest.fixture
def values(spark):
    """Yield a small and a large group, with half the rows tied so that ties span partitions."""
    with session_conf(spark, LARGE_DATA_CONF):
        yield spark.range(3_000).selectExpr(
            "id",
            "if(id % 100 = 1, 'small', 'large') AS team",
            "if(id % 2 = 0, 7, pmod(hash(id), 400) - 200) AS points",
        )


def test_row_numbers_have_no_gaps(values):
    sort_keys = ["points", "id"]
    expected_df = values.select(
        F.row_number().over(Window.orderBy(*sort_keys)) + 40, "*"
    )
    assert collect_sorted_rows(
        ranking.with_row_number(values, sort_keys, "n", start=41)
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_use_code_point_order_with_nulls_first(spark):
    names = [None, "", "B", "a", "é", "￮", "😀"]
    df = spark.range(1).select(F.explode(F.lit(names[::-1])).alias("name"))
    assert collect_sorted_rows(ranking.with_row_number(df, ["name"], "n")) == list(
        enumerate(names, start=1)
    )


@pytest.mark.parametrize("within", [["team"], []])
def test_group_ranks_match_window_functions(values, within):
    window = Window.partitionBy(*within)
    rank = F.dense_rank().over(window.orderBy(F.desc("points")))
    expected_df = values.withColumn("rank", rank).select(
        "*",
        F.sum("points").over(window.orderBy(F.desc("points"), "id")),
        F.count("*").over(window),
        F.max("rank").over(window),
        F.sum("points").over(window),
    )
    assert collect_sorted_rows(
        ranking.with_group_ranks(values, within, "points", "id")
    ) == collect_sorted_rows(expected_df)


def test_running_totals_match_window_functions(values):
    window = Window.partitionBy("team")
    expected_df = values.select(
        "*", F.sum("points").over(window.orderBy("id")), F.sum("points").over(window)
    )
    assert collect_sorted_rows(
        ranking.with_running_total(values, ["team"], ["id"], "points")
    ) == collect_sorted_rows(expected_df)


def test_tied_rows_are_distributed_across_partitions(values):
    ranked_df = ranking.with_group_ranks(
        values.filter("points = 7"), [], "points", "id"
    )
    partition_stats = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("dense_rank"))
        .collect()
    )
    assert {rank for _, _, rank in partition_stats} == {1}
    assert (
        max(size for _, size, _ in partition_stats)
        < sum(size for _, size, _ in partition_stats) / 2
    )


def test_empty_input_returns_no_rows(values):
    assert ranking.with_row_number(values.limit(0), ["id"], "n").isEmpty()
    assert ranking.with_group_ranks(values.limit(0), ["team"], "points", "id").isEmpty()
