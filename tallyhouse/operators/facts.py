"""Star schema fact tables: deduplicated, loadable source rows with surrogate keys.

Rows with a null or unmatched customer or product are retained with a null key, because corporate
expenses have neither and must still count in company totals.

Besides rows that may contain duplicates, each builder accepts optional ``unique`` rows whose
business key is known to occur only once. These skip deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import date_key, period_of
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.spreading import distinct_rows

SURROGATE_KEYS = {
    "account": "account_key",
    "department": "department_key",
    "customer_id": "customer_key",
    "product_id": "product_key",
}
KPI_MEASURES = (
    "active_users",
    "support_tickets",
    "implementation_hours",
    "usage_metric",
    "headcount",
)

# Dimension tables keyed by business key column name.
Dimensions = Mapping[str, DataFrame]


def fact_actuals(
    postings: DataFrame, dimensions: Dimensions, unique: DataFrame | None = None
) -> DataFrame:
    """Build the actuals fact, dated by posting period rather than transaction date."""

    def to_fact_schema(df: DataFrame) -> DataFrame:
        return _with_surrogate_keys(df, dimensions).select(
            "transaction_id",
            date_key("period").alias("date_key"),
            *SURROGATE_KEYS.values(),
            "transaction_date",
            "vendor",
            "amount",
        )

    return _deduplicate_and_transform(postings, unique, to_fact_schema)


def fact_plan(
    plan: DataFrame, dimensions: Dimensions, unique: DataFrame | None = None
) -> DataFrame:
    """Build the budget and forecast fact, assigning ``plan_key`` in natural key order."""
    sort_cols = ["scenario_version", "period", *SURROGATE_KEYS, "forecast_amount"]
    numbered = with_row_number(
        _deduplicate_and_transform(plan, unique), sort_cols, "plan_key"
    )
    return _with_surrogate_keys(numbered, dimensions).select(
        "plan_key",
        date_key("period").alias("date_key"),
        *SURROGATE_KEYS.values(),
        "scenario_version",
        F.col("forecast_amount").alias("plan_amount"),
    )


def fact_opportunities(
    opportunities: DataFrame, dimensions: Dimensions, unique: DataFrame | None = None
) -> DataFrame:
    """Build the opportunities fact, with role-playing created and expected close date keys."""

    def to_fact_schema(df: DataFrame) -> DataFrame:
        return _with_surrogate_keys(df, dimensions).select(
            "opportunity_id",
            date_key(period_of("created_date")).alias("created_date_key"),
            date_key(period_of("expected_close_date")).alias("expected_close_date_key"),
            "customer_key",
            "product_key",
            "stage",
            "pipeline_amount",
            "probability",
            "region",
        )

    return _deduplicate_and_transform(opportunities, unique, to_fact_schema)


def fact_operational_kpis(
    kpis: DataFrame, dimensions: Dimensions, unique: DataFrame | None = None
) -> DataFrame:
    """Build the monthly customer and department KPI fact, numbered in key and measure order."""
    sort_cols = ["period", "record_type", "customer_id", "department", *KPI_MEASURES]
    numbered = with_row_number(
        _deduplicate_and_transform(kpis, unique), sort_cols, "kpi_key"
    )
    return _with_surrogate_keys(numbered, dimensions).select(
        "kpi_key",
        date_key("period").alias("date_key"),
        "record_type",
        "customer_key",
        "department_key",
        *KPI_MEASURES,
    )


def with_business_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add business keys to a fact by joining each dimension on its surrogate key."""
    for business_key, dimension in dimensions.items():
        surrogate_key = SURROGATE_KEYS[business_key]
        fact = join_lookup(
            fact, dimension.select(surrogate_key, business_key), surrogate_key
        )
    return fact


def period_of_key(key: str) -> Column:
    """Convert a ``YYYYMM`` date key to a ``YYYY-MM`` period."""
    return F.overlay(F.col(key).cast("string"), F.lit("-"), 5, 0)


def _deduplicate_and_transform(
    df: DataFrame,
    unique: DataFrame | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    deduplicated = distinct_rows(transform(df))
    return (
        deduplicated if unique is None else deduplicated.unionByName(transform(unique))
    )


def _with_surrogate_keys(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    for business_key, dimension in dimensions.items():
        df = join_lookup(
            df,
            dimension.select(business_key, SURROGATE_KEYS[business_key]),
            business_key,
        )
    return df
