"""Diagnostics that show where a failed control comes from: repeats, rejections and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.operators.ledger import GRAIN_KEYS
from tallyhouse.operators.master_data import REQUIRED_REFERENCES, MasterData
from tallyhouse.session import union_all
from tallyhouse.sources.extracts import Extracts

BUSINESS_KEYS = {
    "erp_transactions": ("transaction_id",),
    "epm_plan": (*GRAIN_KEYS, "scenario_version"),
    "crm_customers": ("customer_id",),
    "crm_opportunities": ("opportunity_id",),
    "operational_kpis": ("period", "record_type", "customer_id", "department"),
    "product_catalog": ("product_id",),
    "departments": ("department",),
}
AMOUNT_COLUMNS = {
    "erp_transactions": "amount",
    "epm_plan": "forecast_amount",
    "crm_opportunities": "pipeline_amount",
}


def profile_key_uniqueness(extracts: Extracts) -> DataFrame:
    """Profile each input table's business key, distinguishing exact duplicates from conflicting rows."""

    def profile_table(table: str) -> DataFrame:
        df = extracts[table]
        row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        key_counts = row_counts.groupBy(*BUSINESS_KEYS[table]).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("versions")
        )
        return key_counts.selectExpr(
            f"'{table}' AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(versions), 0) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(copies > 1) AS repeated_keys",
            "count_if(versions > 1) AS conflicting_keys",
            "coalesce(max(copies), 0) AS max_rows_per_key",
        )

    return union_all(map(profile_table, BUSINESS_KEYS))


def summarise_load_rejections(master_data: MasterData) -> DataFrame:
    """Summarise the row counts and amounts rejected during loading, by extract and reason."""

    def get_rejected_rows(table: str) -> DataFrame:
        amount_expr = f"{AMOUNT_COLUMNS.get(table, 'null')} AS amount"
        table_name_expr = f"'{table}' AS table_name"
        return master_data.rejected(table).selectExpr(
            table_name_expr, "reason", "copies", amount_expr
        )

    return (
        union_all(map(get_rejected_rows, REQUIRED_REFERENCES))
        .groupBy("table_name", "reason")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def find_orphan_references(master_data: MasterData) -> DataFrame:
    """Return each non-null reference missing from its dimension, with its distinct row count and amount.

    Filtering first means only the few rows with an orphan are shuffled for deduplication.
    """

    def find_table_orphans(table: str) -> DataFrame:
        df = master_data.extracts[table]
        reference_cols = [name for name in GRAIN_KEYS if name in df.columns]
        orphan_exprs = {
            name: f"if(known_{name}, null, {name})" for name in reference_cols
        }
        stack_args = ", ".join(
            f"'{name}', {expr}" for name, expr in orphan_exprs.items()
        )
        return (
            master_data.flag_known(df, *reference_cols)
            .filter(f"coalesce({', '.join(orphan_exprs.values())}) IS NOT NULL")
            .distinct()
            .selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(reference_cols)}, {stack_args}) AS (column_name, orphan_value)",
                f"{AMOUNT_COLUMNS.get(table, 'null')} AS amount",
            )
        )

    return (
        union_all(map(find_table_orphans, REQUIRED_REFERENCES))
        .filter(F.col("orphan_value").isNotNull())
        .groupBy("table_name", "column_name", "orphan_value")
        .agg(F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount"))
    )
