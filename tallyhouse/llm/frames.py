"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.session import materialize, session_conf

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stash_columns(rows: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Add working columns and give input columns temporary names until :func:`restore_columns`."""
    stashed_names = [f"_input{i}" for i in range(len(rows.columns))]
    return rows.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_columns(
    df: DataFrame, original: DataFrame, /, *kept: str, **added: Column
) -> DataFrame:
    """Select ``original``'s columns, then the results. A result replaces a same-named column."""
    result_cols = {**{name: F.col(name) for name in kept}, **added}
    results_by_name = {
        name.lower(): (name, value) for name, value in result_cols.items()
    }
    original_cols = [
        results_by_name.pop(name.lower(), (name, F.col(f"_input{i}")))
        for i, name in enumerate(original.columns)
    ]
    names, values = zip(*original_cols, *results_by_name.values())
    # Rename after the select, or an input column would shadow a working column inside any lambda.
    return df.select(*values).toDF(*names)


def with_columns_evaluated_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into downstream filters and lambdas. It
    does not inline through a generator, so the values are wrapped in one that yields a single row.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a non-null composite key for joining per-text results back to their source rows.

    It distinguishes rows with duplicate or null ids, and partitions duplicate texts evenly.
    """
    return {"id_hash": F.xxhash64(id_col), "text_hash": F.xxhash64(text_col)}


ROW_KEY = ["id_hash", "text_hash"]


def settled(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and eagerly delete its shuffle files.

    They would otherwise accumulate on executor disks until a later garbage collection.
    """
    with session_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


def prepare_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a skewed join, where one key may have a third of the rows.

    Spark splits a join's skewed partitions only if it shuffles both sides for that join. An
    aggregate is already partitioned by its key, so it is rebalanced to discard that partitioning.
    """
    return aggregated.hint("rebalance").hint("merge")


def uniform_draw(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample ``max_rows`` rows by a hash of ``keys``, or return all rows if there are fewer."""
    draw = uniform_draw(*keys)
    # Pre-filter so that the final top-k does not receive ``max_rows`` rows from every task.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.where(draw < fraction).orderBy(draw, *keys).limit(max_rows)


def map_texts(func: Callable[[str], Any], return_type: str, texts: Column) -> Column:
    """Apply a Python function to each text via an Arrow UDF. Nulls are passed as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or "") for text in batch], arrow_type)

    return F.arrow_udf(apply, spark_type)(F.make_valid_utf8(texts))
