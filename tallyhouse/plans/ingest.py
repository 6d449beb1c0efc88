"""Load delivered CSV files into typed staging tables and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import map_concurrently, materialize, scratch_path, union_all
from tallyhouse.sources import schemas
from tallyhouse.sources.deliveries import LOADED, parse_lines, drop_header_lines
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore


def ingest_lines(lines: DataFrame, store: SnapshotStore) -> Snapshot:
    """Ingest ``lines``, skipping files already loaded into ``store``.

    The staging tables, ``quarantine`` and ``load_log`` are published atomically. A file is either
    both loaded and logged or neither, so reruns and restarts are idempotent.
    """
    pending = store.update()
    if "load_log" in pending:
        lines = join_lookup(
            lines, pending.read("load_log").select("file_id"), "file_id", "anti"
        )

    unknown = drop_header_lines(lines).filter(
        ~F.col("extract_name").isin(*schemas.EXTRACT_SCHEMAS)
    )
    parsed = union_all(
        parse_lines(lines, name).withColumnRenamed("record", name)
        for name in schemas.EXTRACT_SCHEMAS
    )
    parsed = union_all(
        [parsed, unknown.withColumn("outcome", F.lit("unknown_extract"))]
    )
    is_rejected = F.col("outcome") != LOADED
    rejected_text = F.when(is_rejected, F.col("line_text"))
    parsed = materialize(parsed.withColumn("line_text", rejected_text), "parsed-lines")

    tables = {
        name: parsed.filter(~is_rejected & (F.col("extract_name") == name)).select(
            "file_id", "line_no", f"{name}.*"
        )
        for name in schemas.EXTRACT_SCHEMAS
    }
    tables["quarantine"] = parsed.filter(is_rejected).drop(*schemas.EXTRACT_SCHEMAS)
    tables["load_log"] = parsed.groupBy("file_id", "extract_name", "outcome").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
    map_concurrently(
        store.spark, lambda name: pending.append(name, tables[name]), tables
    )
    return pending.publish()


def extract_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all delivered lines and return line counts by file and outcome."""
    store = SnapshotStore(spark, scratch_path(spark, "staging"))
    return ingest_lines(Extracts(spark, folder)["extract_lines"], store).read(
        "load_log"
    )


def posting_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each delivered ledger line into a typed posting, or report why parsing failed."""
    parsed = parse_lines(Extracts(spark, folder)["extract_lines"], "erp_transactions")
    return parsed.select("file_id", "line_no", "outcome", "record.*")
