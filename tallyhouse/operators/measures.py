"""The governed measures of the reporting layer, for any grouping and filter.

They differ from the marts in two ways: the prior year is offset by twelve calendar months rather
than twelve rows, and operating contribution includes only revenue, cost of revenue and expense.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import (
    accuracy,
    fast_money_sums,
    change_bps,
    gross_margin,
    growth_rate,
    plan_variances,
    ratio,
    totals,
)
from tallyhouse.functions.periods import add_periods, year_of
from tallyhouse.operators import opportunities as sales
from tallyhouse.operators.customers import TOP_CUSTOMERS
from tallyhouse.operators.ledger import DIMENSION_ATTRIBUTES, Ledger
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import union_all
from tallyhouse.settings import Calendar

# Allowed values for each attribute; None matches null (the blank member).
Filters = Mapping[str, Collection[Any]]

CUBE_DIMENSIONS = ("year", "region", "segment", "product_id", "department")

_TIME_COLUMNS = ("period", "year")
_SALES_KEYS = ("product_id", "customer_id")
_SALES_ATTRIBUTES = set(_TIME_COLUMNS).union(
    _SALES_KEYS, *(DIMENSION_ATTRIBUTES[key] for key in _SALES_KEYS)
)
_AMOUNT_COLUMNS = (
    "actual_amount",
    "budget_amount",
    "forecast_amount",
    "revenue",
    "cogs",
    "operating_expense",
    "forecast_revenue",
)


def governed_measures(
    ledger: Ledger,
    calendar: Calendar,
    group_cols: Sequence[str],
    filters: Filters | None = None,
    opportunities: DataFrame | None = None,
    top_customers: bool = False,
) -> DataFrame:
    """Return one row of measures for each combination of ``group_cols`` that has data.

    Passing ``opportunities`` from :func:`enrich_opportunities` adds their amounts and ``coverage``.
    ``top_customers`` adds ``top_10_share`` at the cost of an extra pass at customer grain.
    """
    filters = filters or {}
    attributes = list(dict.fromkeys([*group_cols, *filters]))
    dimension_cols = [name for name in attributes if name not in _TIME_COLUMNS]
    time_col = (
        "year" if "year" in attributes and "period" not in attributes else "period"
    )
    if top_customers:
        ledger = ledger.summarised(
            *dict.fromkeys([time_col, *dimension_cols, "customer_id"])
        )

    df = ledger.totals(time_col, *dimension_cols).select(
        time_col, *dimension_cols, *_AMOUNT_COLUMNS
    )
    aggregates = [
        *totals(*_AMOUNT_COLUMNS),
        F.sum("revenue_ly").alias("revenue_ly"),
        ratio(F.sum("gross_profit_ly"), F.sum("revenue_ly")).alias("gross_margin_ly"),
        F.bool_or(F.col("revenue_ly").isNull()).alias("has_data"),
    ]
    measures = _ledger_measures()
    if opportunities is not None:
        closing_df = _with_year(opportunities).select(
            time_col, *dimension_cols, "gross_amount", "weighted_amount"
        )
        df = union_all([df, closing_df])
        aggregates += sales.amount_aggregates()
        measures["coverage"] = ratio("weighted_amount", "forecast_revenue")
    df = _apply_filters(
        _with_prior_year_measures(df, time_col, dimension_cols, calendar), filters
    )
    if top_customers:
        df = union_all([df, _top_customer_revenue(ledger, group_cols, filters)])
        aggregates += totals("top_revenue")
        measures["top_10_share"] = ratio("top_revenue", "revenue")

    grouped_df = df.groupBy(*group_cols).agg(*aggregates).filter("has_data")
    measures_df = grouped_df.withColumns(measures).drop("has_data", "top_revenue")
    return measures_df.withColumnRenamed("forecast_revenue", "revenue_forecast")


def enrich_opportunities(
    opportunities: DataFrame,
    get_dimension: Callable[[str], DataFrame],
    attributes: Collection[str],
) -> DataFrame:
    """Aggregate opportunities by closing month and join the requested customer and product attributes."""
    unsupported = sorted(set(attributes) - _SALES_ATTRIBUTES)
    if unsupported:
        raise ValueError(
            f"opportunities cannot be grouped or filtered by {', '.join(unsupported)}"
        )
    join_keys = [
        key
        for key in _SALES_KEYS
        if {key, *DIMENSION_ATTRIBUTES[key]} & set(attributes)
    ]
    enriched_df = opportunities.groupBy("period", *join_keys).agg(
        *sales.amount_aggregates()
    )
    for key in join_keys:
        attribute_cols = [
            name for name in DIMENSION_ATTRIBUTES[key] if name in attributes
        ]
        enriched_df = enriched_df.join(
            get_dimension(key).select(key, *attribute_cols), key
        )
    return enriched_df


def measures_cube(ledger: Ledger) -> DataFrame:
    """Compute core measures and paying customer counts for every subset of :data:`CUBE_DIMENSIONS`.

    A customer has one region and one segment, so customer counts are additive across both.
    Customer-level rows are therefore expanded only for the other three dimensions (8 grouping
    sets instead of 32), and region and segment are rolled up from the smaller result.
    """
    non_additive_dims = ("year", "product_id", "department")
    additive_dims = ("region", "segment")
    amount_cols = (
        "revenue",
        "cogs",
        "operating_expense",
        "budget_variance",
        "forecast_variance",
    )
    base_df = ledger.totals(*CUBE_DIMENSIONS, "customer_id").withColumns(
        plan_variances()
    )

    customer_totals = _aggregate_grouping_sets(
        base_df,
        always=["customer_id", *additive_dims],
        optional=non_additive_dims,
        sums=[
            *fast_money_sums(*amount_cols),
            F.sum("revenue_posting_count").alias("invoices"),
        ],
    )
    group_cols = [*non_additive_dims, *(f"by_{name}" for name in non_additive_dims)]
    is_paying = F.col("customer_id").isNotNull() & (F.col("invoices") > 0)
    counts_df = customer_totals.groupBy(*group_cols, *additive_dims).agg(
        *totals(*amount_cols), F.count_if(is_paying).alias("customer_count")
    )
    cube = _aggregate_grouping_sets(
        counts_df,
        always=group_cols,
        optional=additive_dims,
        sums=[*totals(*amount_cols), F.sum("customer_count").alias("customer_count")],
    )

    grouping_label = F.concat_ws(
        ",", *(F.when(F.col(f"by_{name}"), name) for name in CUBE_DIMENSIONS)
    )
    return cube.withColumns(gross_margin()).select(
        F.when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by"),
        *CUBE_DIMENSIONS,
        "revenue",
        "gross_profit",
        _contribution().alias("operating_contribution"),
        "gross_margin_pct",
        "budget_variance",
        "forecast_variance",
        "customer_count",
    )


def _contribution() -> Column:
    return F.col("revenue") + F.col("cogs") + F.col("operating_expense")


def _ledger_measures() -> dict[str, Column]:
    margin = gross_margin()
    return {
        **margin,
        **plan_variances(),
        "operating_contribution": _contribution(),
        "contribution_margin_pct": ratio(_contribution(), "revenue"),
        "revenue_yoy_pct": growth_rate("revenue", "revenue_ly"),
        "gross_margin_bps": change_bps(margin["gross_margin_pct"], "gross_margin_ly"),
        "forecast_accuracy_pct": accuracy("revenue", "forecast_revenue"),
    }


def _with_prior_year_measures(
    sums: DataFrame, time_col: str, others: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Duplicate each row one year forward to supply prior-year measures without a self-join."""
    one_year_later = (
        F.col("year") + 1 if time_col == "year" else add_periods("period", 12)
    )
    calendar_end = calendar.last_year if time_col == "year" else calendar.last
    amount_cols = [name for name in sums.columns if name not in (time_col, *others)]
    is_shifted = F.col("shifted")
    revenue = F.zeroifnull("revenue")
    return (
        sums.withColumn("shifted", F.explode(F.lit([False, True])))
        .select(
            F.when(is_shifted, one_year_later)
            .otherwise(F.col(time_col))
            .alias(time_col),
            *others,
            *(F.when(~is_shifted, F.col(name)).alias(name) for name in amount_cols),
            F.when(is_shifted, revenue).alias("revenue_ly"),
            F.when(is_shifted, revenue + F.zeroifnull("cogs")).alias("gross_profit_ly"),
        )
        .filter(F.col(time_col) <= calendar_end)
    )


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", year_of("period")) if "period" in df.columns else df


def _apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    df = _with_year(df)
    for name, values in filters.items():
        predicate = F.col(name).isin([value for value in values if value is not None])
        df = df.filter(
            predicate | F.col(name).isNull() if None in values else predicate
        )
    return df


def _top_customer_revenue(
    ledger: Ledger, group_cols: Sequence[str], filters: Filters
) -> DataFrame:
    grain = list(dict.fromkeys([*group_cols, "customer_id"]))
    customers = _apply_filters(
        ledger.totals(*dict.fromkeys([*grain, *filters])), filters
    ).filter("customer_id IS NOT NULL AND revenue_posting_count > 0")
    if set(filters) - set(grain):
        customers = customers.groupBy(*grain).agg(*totals("revenue"))
    top_customers = top_n_per_group(
        customers, group_cols, [F.desc("revenue"), "customer_id"], TOP_CUSTOMERS
    )
    return top_customers.select(*group_cols, F.col("revenue").alias("top_revenue"))


def _aggregate_grouping_sets(
    df: DataFrame,
    always: Sequence[str],
    optional: Sequence[str],
    sums: Sequence[Column],
) -> DataFrame:
    """Group by ``always`` plus each subset of ``optional``; ``by_<name>`` flags the subset's columns."""
    grouping_sets = [
        [*always, *subset]
        for size in range(len(optional) + 1)
        for subset in combinations(optional, size)
    ]
    flags = [(F.grouping(name) == 0).alias(f"by_{name}") for name in optional]
    return df.groupingSets(grouping_sets, *always, *optional).agg(*sums, *flags)
