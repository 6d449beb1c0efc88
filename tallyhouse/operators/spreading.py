"""Repartitioning to limit per-task memory when grouping by high-cardinality keys.

By default, Spark partially aggregates a whole file split, which saves nothing if most keys are
unique, and then coalesces shuffle partitions by compressed size. Either can give a task millions
of keys. Here the partition count scales with input size to keep the data per task constant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallyhouse.session import input_bytes

# In Parquet, this holds a few hundred thousand postings.
INPUT_BYTES_PER_TASK = 4 << 20
# Once this limit is reached, partitions grow and may spill.
MAX_TASKS = 1 << 15


def repartition_for_grouping(
    df: DataFrame, *keys: str, density: float = 1
) -> DataFrame:
    """Repartition ``df`` so that a grouping that includes ``keys`` needs no further shuffle.

    All rows for a key go to one task, so keys must be fine-grained, such as a posting or ledger
    cell. The input is returned as is if it needs at most one task per core or its size is unknown.
    ``density`` is the number of rows per byte of input, relative to that of postings.
    """
    num_partitions = min(
        math.ceil(density * input_bytes(df) / INPUT_BYTES_PER_TASK), MAX_TASKS
    )
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(num_partitions, *keys)


def distinct_rows(df: DataFrame, density: float = 1) -> DataFrame:
    """Deduplicate like ``df.distinct()``, optimized for extracts with few duplicates."""
    return repartition_for_grouping(df, *df.columns, density=density).distinct()
