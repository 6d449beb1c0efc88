"""Sorted CSV and Parquet exports for analysts, dashboards and spreadsheets.

Each export is range-partitioned and sorted, so reading its files in name order yields sorted rows
and the write is balanced across tasks. A rerun replaces the entire set of exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import statement_order
from tallyhouse.plans.model import EXECUTIVE_MARTS
from tallyhouse.plans.warehouse import FINANCE_MARTS, StoredMarts, row_counts
from tallyhouse.session import map_concurrently, scratch_path
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

# Each export's sort keys uniquely identify a row. A "-" prefix sorts descending; nulls sort last.
ANALYSIS_SORT_KEYS = {
    "pnl_trend": ("period",),
    "actual_vs_forecast": ("period", "statement_line"),
    "actual_vs_budget": ("period", "statement_line"),
    "customer_revenue_growth": ("year", "-revenue_growth", "customer_id"),
    "customer_profit_ranking": ("year", "gross_profit_rank", "customer_id"),
    "customer_margin_trend": ("customer_id", "period"),
    "product_revenue_mix": ("year", "-revenue", "product_name", "revenue_stream"),
    "regional_performance": ("period", "region"),
    "forecast_error_trend": ("region", "period"),
    "coverage_trend": ("period",),
    "department_opex_variance": ("period", "unfavorable_rank", "department", "account"),
    "customer_pareto": ("year", "revenue_rank", "customer_id"),
    "profitability_movers": ("-gross_profit_change", "customer_id"),
    "operational_drivers": ("year", "gross_margin_pct", "customer_id"),
}
MART_SORT_KEYS = {
    "executive_kpis": ("period",),
    "customer_portfolio": ("year", "revenue_rank", "customer_id"),
    "customer_concentration": ("period",),
    "margin_bridge": ("year", "dimension_type", "member_name"),
    "forecast_accuracy": ("period", "entity_type", "entity_name"),
    "opportunity_stages": ("period", "region", "stage"),
    "opex_management": ("period", "department", "account"),
    "regional_scorecard": ("period", "region"),
    "issue_register": ("period", "issue_id", "entity_name"),
    "scenario_analysis": ("display_order",),
}


def export_analyses(warehouse: StoredMarts, target: str) -> Snapshot:
    """Publish the fourteen standard analyses of one warehouse snapshot as ``<name>.csv``."""
    return _export(warehouse, target, ANALYSIS_SORT_KEYS, ["csv"])


def export_marts(warehouse: StoredMarts, target: str) -> Snapshot:
    """Publish the ten executive marts as ``<name>.csv`` and ZSTD-compressed ``<name>.parquet``."""
    return _export(warehouse, target, MART_SORT_KEYS, ["csv", "parquet"])


def count_exported_rows(snapshot: Snapshot) -> DataFrame:
    """Read each export back and return its row count."""
    name, file_format = (F.substring_index("file", ".", index) for index in (1, -1))
    return row_counts(snapshot, list(snapshot.tables), "file").select(
        name.alias("output_name"), file_format.alias("file_format"), "row_count"
    )


def analysis_export(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the finance marts, export the analyses from them, and return row counts."""
    warehouse = StoredMarts.begin(spark, folder)
    # Several analyses need finance_monthly, so build it first and aggregate the rest from it.
    warehouse.tables("finance_monthly")
    snapshot = export_analyses(
        warehouse.publish(*FINANCE_MARTS), scratch_path(spark, "analyses")
    )
    return count_exported_rows(snapshot).drop("file_format")


def executive_export(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the executive marts, export them as CSV and Parquet, and return row counts."""
    warehouse = StoredMarts.begin(spark, folder).publish(*EXECUTIVE_MARTS)
    return count_exported_rows(export_marts(warehouse, scratch_path(spark, "marts")))


def _export(
    warehouse: StoredMarts,
    target: str,
    sort_keys: dict[str, Sequence[str]],
    formats: Sequence[str],
) -> Snapshot:
    pending = SnapshotStore(warehouse.spark, target).rebuild()

    def write_export(file_name: str) -> None:
        name, file_format = file_name.split(".")
        pending.write(
            file_name,
            _sort_rows(getattr(warehouse, name), sort_keys[name]),
            file_format,
        )

    file_names = [
        f"{name}.{file_format}" for name in sort_keys for file_format in formats
    ]
    map_concurrently(warehouse.spark, write_export, file_names)
    snapshot = warehouse.snapshot
    return pending.publish(
        warehouse=snapshot.store.folder.root, warehouse_version=snapshot.version
    )


def _sort_rows(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    sort_cols = []
    for key in sort_keys:
        col = (
            statement_order(F.col(key))
            if key == "statement_line"
            else F.col(key.lstrip("-"))
        )
        sort_cols.append(
            col.desc_nulls_last() if key.startswith("-") else col.asc_nulls_last()
        )
    return df.orderBy(*sort_cols)
