from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import fits_broadcast, join_null_safe, salted_join
from tallyhouse.session import session_conf
from tests.helpers import LARGE_DATA_CONF, collect_sorted_rows


@pytest.fixture
def sides(spark):
    """Yield a skewed DataFrame (50% on one hot key, 25% null keys) and a lookup table."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 3 WHEN id % 4 = 1 THEN null ELSE id % 300 END AS key"
    )
    with session_conf(spark, LARGE_DATA_CONF):
        yield (
            spark.range(4_000, numPartitions=32).selectExpr("id", key_expr),
            spark.range(200).selectExpr("id AS key", "id * 10 AS label"),
        )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = salted_join(skewed_df, lookup_df, "key", how, rows_per_task=60)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_keys_across_partitions(sides):
    salted_df = salted_join(*sides, "key", "left", rows_per_task=60)
    partition_stats = (
        salted_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("label"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 1_000


def test_fits_broadcast_depends_on_size(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))


def test_null_safe_join_matches_nulls(spark):
    left_df = spark.sql("VALUES ('a', 1), (null, 2), ('b', 3) t(key, one)")
    right_df = spark.sql("VALUES ('a', 4), (null, 5) t(key, other)")
    assert set(collect_sorted_rows(join_null_safe(left_df, right_df, ["key"]))) == {
        ("a", 1, 4),
        (None, 2, 5),
    }
