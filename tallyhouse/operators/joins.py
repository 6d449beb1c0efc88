"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import estimated_bytes, materialize, shuffle_partitions

ROWS_PER_TASK = 100_000
# Any key outside the 10,000 most frequent holds under 0.01% of the rows and is not salted.
MAX_SALTED_KEYS = 10_000
# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Whether the estimated size is within ``times`` the ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= multiplier * threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join to a lookup with unique keys, using a broadcast join if it fits, else a salted join.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Salting scans the key column
    of ``df`` an extra time, so join before any expensive transformation.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how, rows_per_task)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, rows_per_task: int
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count.

    Only lookup rows for hot keys are replicated. The salt derives from the input partition ID,
    so it distributes even identical rows and is stable across task retries.
    """
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    required_salts = F.least(
        F.ceil(F.count("*") / rows_per_task), F.lit(max_salts)
    ).cast("int")
    hot_keys = materialize(
        df.groupBy(F.col(key).alias("_busy_key"))
        .agg(required_salts.alias("_ways"))
        .filter(F.col("_ways") > 1)
        .orderBy(F.desc("_ways"), "_busy_key")
        .limit(MAX_SALTED_KEYS),
        "busy-keys",
    )
    if hot_keys.isEmpty():
        return df.join(lookup, key, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_busy_key")), "left"
        )

    salt_count = F.coalesce("_ways", F.lit(1))
    salted = with_salt_count(df).select(
        *df.columns, (F.spark_partition_id() % salt_count).alias("_salt")
    )
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
