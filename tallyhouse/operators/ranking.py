"""Row numbers, ranks and running totals over groups too large for one task.

A window sorts each of its partitions in a single task, which fails for groups such as all
customers in a year. These operators range-partition by the sort order instead, process each
partition independently, and apply per-partition offsets to get the global result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

# monotonically_increasing_id keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1

SortOrder = Sequence[Column | str]


def with_row_number(
    rows: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. ``order`` must have no ties."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = _materialise_partition_ids(
        sorted_df.withColumn("_position", position)
    )

    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.get(F.from_json(F.lit(str(list(offsets))), "array<bigint>"), "_slice")
    return partitioned_df.select(
        (offset + F.col("_position")).alias(output_col), *rows.columns
    )


def with_group_ranks(
    rows: DataFrame, within: Sequence[str], value: str, key: str
) -> DataFrame:
    """Rank the rows in each group by descending ``value``. Spark prunes unused output columns.

    The unique ``key`` breaks ties, which also spreads a large tie across several partitions.
    Neither ``value`` nor the ``within`` columns may be null.

    * ``dense_rank``: starts at 1; ties share a rank and leave no gap.
    * ``running_total``: cumulative sum of ``value``, including the current row.
    * ``group_rows``, ``group_ranks``, ``group_total``: the group's row count, max rank and sum.
    """
    order = [F.desc(value), key]
    rank_window = Window.partitionBy("_slice", *within).orderBy(F.desc(value))
    local_rank = F.dense_rank().over(rank_window).alias("_rank")
    return _with_partition_running_sum(rows, within, order, value, local_rank).select(
        *rows.columns,
        (F.col("_ranks_before") + F.col("_rank")).alias("dense_rank"),
        "running_total",
        "group_rows",
        "group_ranks",
        "group_total",
    )


def with_running_total(
    rows: DataFrame, within: Sequence[str], order: SortOrder, value: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value``. ``order`` must have no ties."""
    cumulative_df = _with_partition_running_sum(rows, within, order, value)
    return cumulative_df.select(*rows.columns, "running_total", "group_total")


def top_n_per_group(
    rows: DataFrame, within: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so entire groups are not shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def _materialise_partition_ids(partitioned_df: DataFrame) -> DataFrame:
    """Materialize partition IDs, since range bounds are sampled and may change if recomputed."""
    return materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _with_partition_running_sum(
    rows: DataFrame,
    within: Sequence[str],
    order: SortOrder,
    value: str,
    *extra_cols: Column,
) -> DataFrame:
    """Compute a running sum of ``value`` per partition, then join and add the partition offsets."""
    partitioned_df = _materialise_partition_ids(
        rows.repartitionByRange(*within, *order)
    )
    running_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.select(
            "*", F.sum(value).over(running_window).alias("_sum"), *extra_cols
        )
        .join(
            _compute_partition_offsets(partitioned_df, within, value),
            ["_slice", *within],
        )
        .withColumn("running_total", F.col("_sum_before") + F.col("_sum"))
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, within: Sequence[str], value: str
) -> DataFrame:
    """Return the rank offset, sum offset and group totals for each partition of each group."""
    stats_df = partitioned_df.groupBy("_slice", *within).agg(
        F.count("*").alias("size"),
        F.sum(value).alias("total"),
        F.count_distinct(value).alias("values"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    group_window = Window.partitionBy(*within)
    ordered_window = group_window.orderBy("_slice")
    has_boundary_tie = F.col("high").eqNullSafe(F.lag("low").over(ordered_window))
    stats_df = stats_df.withColumn(
        "new_values", F.col("values") - has_boundary_tie.cast("int")
    )
    return stats_df.select(
        "_slice",
        *within,
        (F.sum("new_values").over(ordered_window) - F.col("values")).alias(
            "_ranks_before"
        ),
        (F.sum("total").over(ordered_window) - F.col("total")).alias("_sum_before"),
        F.sum("size").over(group_window).alias("group_rows"),
        F.sum("new_values").over(group_window).alias("group_ranks"),
        F.sum("total").over(group_window).alias("group_total"),
    )
