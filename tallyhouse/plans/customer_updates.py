"""Upsert incoming customer records into the dimension, keeping surrogate keys stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import dim_customer
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.session import materialize, run_concurrently, scratch_path
from tallyhouse.sources import schemas
from tallyhouse.sources.deliveries import LOADED, parse_lines
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

DIMENSION_TABLE = "dim_customer"
QUARANTINE_TABLE = "quarantine"

_COLUMNS = schemas.EXTRACT_SCHEMAS["crm_customers"].names
# A row's source file and line. The highest (file_id, line_no) takes precedence; null sorts first.
_ORIGIN_TYPE = "struct<file_id bigint, line_no int>"


def store_customers(customers_df: DataFrame, store: SnapshotStore) -> Snapshot:
    """Assign surrogate keys and publish the initial snapshot of the customer dimension."""
    attempt = store.rebuild()
    dimension_df = dim_customer(customers_df).withColumn(
        "origin", F.lit(None).cast(_ORIGIN_TYPE)
    )
    attempt.write(DIMENSION_TABLE, dimension_df)
    return attempt.publish()


def upsert_customers(lines_df: DataFrame, store: SnapshotStore) -> Snapshot:
    """Upsert the latest valid record for each customer and quarantine malformed lines.

    A record overwrites all attributes, even with nulls. New customers get the next surrogate keys
    in ID order, and existing ones are never deleted or rekeyed. Replaying lines is idempotent.
    """
    attempt = store.update()
    parsed_df = materialize(parse_lines(lines_df, "crm_customers"), "customer-lines")
    is_valid = F.col("outcome") == LOADED
    malformed_df = parsed_df.filter(~is_valid).drop("record")
    if QUARANTINE_TABLE in attempt:
        malformed_df = malformed_df.join(
            attempt.read(QUARANTINE_TABLE), ["file_id", "line_no"], "anti"
        )
    run_concurrently(
        store.spark,
        lambda: attempt.append(QUARANTINE_TABLE, malformed_df),
        lambda: attempt.write(
            DIMENSION_TABLE,
            _merge_updates(attempt.read(DIMENSION_TABLE), parsed_df.filter(is_valid)),
        ),
    )
    return attempt.publish()


def customer_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the customers in ``after``, each labeled ``inserted``, ``updated`` or ``kept``."""
    attributes = F.struct(*_COLUMNS)
    previous_df = before.read(DIMENSION_TABLE).select(
        "customer_key", attributes.alias("was")
    )
    change_type = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("was").eqNullSafe(attributes), "kept")
        .otherwise("updated")
    )
    joined_df = after.read(DIMENSION_TABLE).join(previous_df, "customer_key", "left")
    return joined_df.select("customer_key", *_COLUMNS, change_type.alias("change"))


def customer_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer dimension, upsert the incoming customer files, and return the result."""
    extracts = Extracts(spark, folder)
    store = SnapshotStore(spark, scratch_path(spark, "customers"))
    before = store_customers(extracts["crm_customers"], store)
    return customer_changes(before, upsert_customers(extracts["extract_lines"], store))


def _merge_updates(dimension_df: DataFrame, valid_lines_df: DataFrame) -> DataFrame:
    origin = F.struct("file_id", "line_no").alias("origin")
    updates_df = valid_lines_df.groupBy("record.customer_id").agg(
        F.max(F.struct(origin, "record")).alias("update")
    )
    stored_record = F.struct("origin", F.struct(*_COLUMNS).alias("record"))
    existing_df = dimension_df.join(updates_df, "customer_id", "left").select(
        "customer_key", F.greatest(stored_record, "update").alias("update")
    )
    (max_key,) = dimension_df.agg(F.zeroifnull(F.max("customer_key"))).first()
    unmatched_df = updates_df.join(dimension_df, "customer_id", "anti")
    inserts_df = with_row_number(
        unmatched_df, ["customer_id"], "customer_key", start=max_key + 1
    )
    merged_df = existing_df.unionByName(inserts_df.drop("customer_id"))
    return merged_df.select("customer_key", "update.record.*", "update.origin")
