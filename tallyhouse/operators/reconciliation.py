"""Reconcile control totals across the source, fact and mart layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.numeric import fast_money_sums, totals, totals_reconcile
from tallyhouse.operators.master_data import SuspectRowsProvider, MasterData
from tallyhouse.session import literal_table, union_all
from tallyhouse.sources.extracts import Extracts

# Maps each reconciled measure to its amount column in the facts and the mart.
MEASURES = {
    "Actuals": "actual_amount",
    "Budget": "budget_amount",
    "Forecast": "forecast_amount",
}
LAYER_TOTALS = ("source_total", "fact_total", "mart_total")


def control_totals(
    extracts: Extracts, facts_df: DataFrame, mart_df: DataFrame
) -> DataFrame:
    """Sum each measure independently in each layer. Source totals include duplicate rows."""
    source_df = _to_measure_rows(extracts["erp_transactions"], extracts["epm_plan"])
    layer_dfs = [
        source_df.groupBy("measure")
        .agg(*fast_money_sums("amount"))
        .toDF("measure", "source_total"),
        _compute_layer_totals(facts_df, "fact_total"),
        _compute_layer_totals(mart_df, "mart_total"),
    ]
    return (
        union_all(layer_dfs)
        .groupBy("measure")
        .agg(*totals(*LAYER_TOTALS))
        .withColumn("reconciled", totals_reconcile(*LAYER_TOTALS))
    )


def load_gaps(
    master: MasterData, get_suspect_rows: SuspectRowsProvider | None = None
) -> DataFrame:
    """Sum the amounts of duplicate and rejected rows per measure in a single grouped pass."""
    get_suspect_rows = get_suspect_rows or master.extracts.__getitem__
    postings = master.screen("erp_transactions", get_suspect_rows("erp_transactions"))
    postings = postings.groupBy("transaction_id", "amount", "reason")
    plan_df = master.screen("epm_plan", get_suspect_rows("epm_plan"))
    counts_df = _to_measure_rows(
        postings.count(), plan_df.groupBy(*plan_df.columns).count(), "count", "reason"
    )
    excluded_df = counts_df.selectExpr(
        "measure",
        "amount * cast(count - 1 AS decimal(18,0)) AS repeated_total",
        "if(reason IS NOT NULL, amount, null) AS rejected_total",
    )
    measures_df = literal_table(
        plan_df.sparkSession, ({"measure": m} for m in MEASURES), "measure string"
    )
    excluded_df = union_all([excluded_df, measures_df])
    return excluded_df.groupBy("measure").agg(
        *totals("repeated_total", "rejected_total")
    )


def reconciliation(layer_totals_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Extend :func:`control_totals` with a breakdown of the source-to-fact difference.

    :func:`load_gaps` reads only the source, not the facts, so amounts modified
    after loading remain an unexplained difference.
    """
    source_col, *warehouse_cols = LAYER_TOTALS
    return (
        union_all([layer_totals_df, excluded_df])
        .groupBy("measure")
        .agg(*totals(source_col, "repeated_total", "rejected_total", *warehouse_cols))
        .withColumn("reconciled", totals_reconcile(*LAYER_TOTALS))
    )


def _to_measure_rows(
    postings_df: DataFrame, plan_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union actuals, budget and forecast as ``measure`` and ``amount``; drop other plan versions."""
    budget_forecast_df = plan_df.filter("scenario_version IN ('Budget', 'Forecast')")
    return postings_df.selectExpr(
        "'Actuals' AS measure", "amount", *extra_cols
    ).unionByName(
        budget_forecast_df.selectExpr(
            "scenario_version AS measure", "forecast_amount AS amount", *extra_cols
        )
    )


def _compute_layer_totals(df: DataFrame, total_col: str) -> DataFrame:
    amounts_df = df.select(*MEASURES.values()).toDF(*MEASURES)
    return amounts_df.agg(*fast_money_sums(*MEASURES)).unpivot(
        [], list(MEASURES), "measure", total_col
    )
