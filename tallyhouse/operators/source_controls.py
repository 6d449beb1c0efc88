"""The 25 data quality controls for extract loads. Each passes if its ``failure_count`` is 0.

Counts are based on raw source rows, including duplicates. Controls in the same group that check
the same table share a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY_TOLERANCE
from tallyhouse.operators.facts import KPI_MEASURES
from tallyhouse.operators.master_data import (
    MASTER_TABLES,
    REQUIRED_REFERENCES,
    SuspectRowsProvider,
    MasterData,
)
from tallyhouse.operators.profiling import BUSINESS_KEYS
from tallyhouse.session import union_all

_UNKNOWN_PLAN_VERSION = "scenario_version NOT IN ('Budget', 'Forecast')"
_INVALID_OPPORTUNITY = "probability NOT BETWEEN 0 AND 1 OR pipeline_amount < 0"
_NEGATIVE_KPI = f"least({', '.join(KPI_MEASURES)}) < 0"
_ORPHAN_CUSTOMER = "customer_id IS NOT NULL AND NOT known_customer_id"
_ORPHAN_PRODUCT = "product_id IS NOT NULL AND NOT known_product_id"

# All conditions under which a loadable row fails a reference or value control.
_VIOLATION_CONDITIONS = {
    "erp_transactions": (
        "amount IS NULL",
        "NOT known_account",
        _ORPHAN_CUSTOMER,
        _ORPHAN_PRODUCT,
    ),
    "epm_plan": (
        "forecast_amount IS NULL",
        _UNKNOWN_PLAN_VERSION,
        _ORPHAN_CUSTOMER,
        _ORPHAN_PRODUCT,
    ),
    "crm_opportunities": (_INVALID_OPPORTUNITY,),
    "operational_kpis": (
        "record_type = 'Department' AND NOT known_department",
        "record_type = 'Customer' AND NOT known_customer_id",
        _NEGATIVE_KPI,
    ),
}


def load_controls(
    master: MasterData, get_suspect_rows: SuspectRowsProvider | None = None
) -> DataFrame:
    """Check for rows dropped during loading and for duplicate primary or natural keys."""
    get_suspect_rows = get_suspect_rows or master.extracts.__getitem__
    dropped_row_count = "sum(if(loaded, 0, copies))"
    duplicate_row_count = "sum(if(loaded, copies - 1, 0))"
    duplicate_key_count = "count_if(loaded AND copies > 1)"
    return union_all(
        [
            _aggregate_control_counts(
                _count_rows_per_key(master, "erp_transactions", get_suspect_rows),
                actual_source_fact_row_count=dropped_row_count,
                actual_transaction_pk_unique=duplicate_row_count,
            ),
            _aggregate_control_counts(
                _count_rows_per_key(master, "epm_plan", get_suspect_rows),
                plan_source_fact_row_count=dropped_row_count,
                plan_natural_grain_unique=duplicate_key_count,
            ),
            _aggregate_control_counts(
                _count_rows_per_key(master, "crm_opportunities", get_suspect_rows),
                pipeline_source_fact_row_count=dropped_row_count,
                pipeline_opportunity_pk_unique=duplicate_row_count,
            ),
            _aggregate_control_counts(
                _count_rows_per_key(master, "operational_kpis", get_suspect_rows),
                operational_source_fact_row_count=dropped_row_count,
                operational_kpi_natural_grain_unique=duplicate_key_count,
            ),
            _aggregate_control_counts(
                master.members("customer_id"),
                customer_dimension_pk_unique="count(*) - count(DISTINCT customer_id)",
            ),
        ]
    )


def reference_controls(
    master: MasterData, get_suspect_rows: SuspectRowsProvider | None = None
) -> DataFrame:
    """Check for missing required dimensions and orphaned customer or product foreign keys."""
    get_suspect_rows = get_suspect_rows or master.extracts.__getitem__

    def count_by_flags(
        table: str, references: tuple[str, ...], **flag_exprs: str
    ) -> DataFrame:
        """Count rows per customer and flag combination first, to keep the customer join small."""
        flagged_df = master.flag_known(get_suspect_rows(table), *references)
        grouped = flagged_df.groupBy(
            "customer_id",
            *(F.expr(f"{expr} AS {name}") for name, expr in flag_exprs.items()),
        )
        counts_df = grouped.agg(F.count("*").alias("copies"))
        return master.flag_known(counts_df, "customer_id", skewed=False)

    def count_where(condition: str) -> str:
        return f"sum(if({condition}, copies, 0))"

    def check_ledger_references(prefix: str, table: str, amount_col: str) -> DataFrame:
        has_required_dimensions = "known_period AND known_account AND known_department"
        counts_df = count_by_flags(
            table,
            ("period", "account", "department", "product_id"),
            complete=f"{has_required_dimensions} AND {amount_col} IS NOT NULL",
            stray_product=_ORPHAN_PRODUCT,
        )
        checks = {
            "required_dimensions": count_where("NOT complete"),
            "customer_fk": count_where(_ORPHAN_CUSTOMER),
            "product_fk": count_where("stray_product"),
        }
        return _aggregate_control_counts(
            counts_df, **{f"{prefix}_{name}": expr for name, expr in checks.items()}
        )

    opportunity_counts_df = count_by_flags(
        "crm_opportunities",
        ("created_date", "expected_close_date", "product_id"),
        complete="known_created_date AND known_expected_close_date AND product_id IS NOT NULL",
        stray_product="NOT known_product_id",
    )
    kpi_counts_df = count_by_flags(
        "operational_kpis",
        ("period", "department"),
        complete="known_period AND (record_type <> 'Department' OR known_department)",
        needs_customer="record_type = 'Customer'",
    )
    return union_all(
        [
            check_ledger_references("actual", "erp_transactions", "amount"),
            check_ledger_references("plan", "epm_plan", "forecast_amount"),
            _aggregate_control_counts(
                opportunity_counts_df,
                pipeline_required_dimensions=count_where(
                    "NOT complete OR customer_id IS NULL"
                ),
                pipeline_customer_fk=count_where("NOT known_customer_id"),
                pipeline_product_fk=count_where("stray_product"),
            ),
            _aggregate_control_counts(
                kpi_counts_df,
                operational_required_dimensions=count_where(
                    "NOT complete OR (needs_customer AND NOT known_customer_id)"
                ),
            ),
        ]
    )


def value_controls(
    master: MasterData,
    layer_totals_df: DataFrame,
    get_suspect_rows: SuspectRowsProvider | None = None,
) -> DataFrame:
    """Check for invalid values in loadable rows and for control totals that don't reconcile."""
    get_suspect_rows = get_suspect_rows or master.extracts.__getitem__

    def get_loadable_rows(table: str) -> DataFrame:
        return master.loadable(table, get_suspect_rows(table))

    return union_all(
        [
            _aggregate_control_counts(
                get_loadable_rows("epm_plan"),
                plan_versions_valid=f"count_if({_UNKNOWN_PLAN_VERSION})",
            ),
            _aggregate_control_counts(
                get_loadable_rows("crm_opportunities").filter(_INVALID_OPPORTUNITY),
                pipeline_probability_valid="count(*)",
            ),
            _aggregate_control_counts(
                get_loadable_rows("operational_kpis"),
                operational_kpis_nonnegative=f"count_if({_NEGATIVE_KPI})",
            ),
            total_controls(layer_totals_df),
        ]
    )


def total_controls(layer_totals_df: DataFrame) -> DataFrame:
    """Check that source-to-fact and fact-to-mart totals match within tolerance."""
    is_actuals = "measure = 'Actuals'"
    source_fact_mismatch = f"abs(source_total - fact_total) > {MONEY_TOLERANCE}"
    fact_mart_mismatch = f"abs(fact_total - mart_total) > {MONEY_TOLERANCE}"
    return _aggregate_control_counts(
        layer_totals_df,
        actual_source_fact_reconciliation=f"count_if({is_actuals} AND {source_fact_mismatch})",
        actual_fact_mart_reconciliation=f"count_if({is_actuals} AND {fact_mart_mismatch})",
        plan_reconciliation=f"count_if(NOT {is_actuals} AND ({source_fact_mismatch} OR {fact_mart_mismatch}))",
    )


def resolve_business_key(
    master: MasterData, table: str, df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the validated rows and their business key, with unknown optional references nulled."""
    key_cols = BUSINESS_KEYS[table]
    optional_refs = [
        name
        for name in key_cols
        if name in MASTER_TABLES.keys() - REQUIRED_REFERENCES[table]
    ]
    key_exprs = [
        f"if(known_{name}, {name}, null)" if name in optional_refs else name
        for name in key_cols
    ]
    return master.flag_known(master.screen(table, df), *optional_refs), list(
        map(F.expr, key_exprs)
    )


def with_violation_flag(
    master: MasterData, table: str, validated_df: DataFrame
) -> DataFrame:
    """Flag rows from :func:`resolve_business_key` as ``faulty`` if they fail a row-level control."""
    if table == "erp_transactions":
        validated_df = master.flag_known(
            validated_df, "account", "product_id", "customer_id"
        )
    has_violation = " OR ".join(["reason IS NOT NULL", *_VIOLATION_CONDITIONS[table]])
    return validated_df.withColumn("faulty", F.expr(f"({has_violation}) IS TRUE"))


def _count_rows_per_key(
    master: MasterData, table: str, get_suspect_rows: SuspectRowsProvider
) -> DataFrame:
    """Count rows per resolved business key, in which unknown optional references are null.

    Malformed lines have no key and are counted as not loaded.
    """
    malformed_df = master.extracts.rejected_lines().filter(
        F.col("extract_name") == table
    )
    validated_df, key_cols = resolve_business_key(
        master, table, get_suspect_rows(table)
    )
    return (
        validated_df.groupBy(F.col("reason").isNull().alias("loaded"), *key_cols)
        .agg(F.count("*").alias("copies"))
        .select("loaded", "copies")
        .union(malformed_df.select(F.lit(False), F.lit(1)))
    )


def _aggregate_control_counts(df: DataFrame, **count_exprs: str) -> DataFrame:
    """Return one failure count row per named aggregate, even when ``df`` is empty."""
    aggregates = (
        f"coalesce({expr}, 0) AS {name}" for name, expr in count_exprs.items()
    )
    return df.selectExpr(*aggregates).unpivot(
        [], list(count_exprs), "check_name", "failure_count"
    )
