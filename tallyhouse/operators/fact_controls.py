"""Load controls evaluated against the stored star schema rather than the source extracts.

These apply the check names and rules of ``source_controls`` to the stored rows and their surrogate
keys to detect rows lost, duplicated or modified after loading. Each fact table is scanned once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.facts import KPI_MEASURES, SURROGATE_KEYS
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import union_all

# Maps each fact table to its source extract.
FACT_SOURCES = {
    "fact_actuals": "erp_transactions",
    "fact_plan": "epm_plan",
    "fact_opportunities": "crm_opportunities",
    "fact_operational_kpis": "operational_kpis",
}
_GRAIN_KEYS = ("date_key", *SURROGATE_KEYS.values())
_REQUIRED_KEYS_MATCHED = (
    "listed_date_key AND listed_account_key AND listed_department_key"
)
_ORPHAN_KEY_CONDITIONS = {
    "customer_fk": "customer_key IS NOT NULL AND NOT listed_customer_key",
    "product_fk": "product_key IS NOT NULL AND NOT listed_product_key",
}
_SURPLUS_ROWS = "sum(copies - 1)"
_REPEATED_KEYS = "count_if(copies > 1)"


def stored_fact_controls(
    tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int]
) -> DataFrame:
    """Evaluate the 22 row and key controls, given the expected row count of each fact table."""

    def check_fact(
        fact_name: str,
        prefix: str,
        foreign_keys: Sequence[str],
        grain: Sequence[str],
        uniqueness_checks: Mapping[str, str],
        **failure_conditions: str,
    ) -> DataFrame:
        df = tables[fact_name]
        for key in foreign_keys:
            dim_name = key.split("_")[-2]
            dim_keys = (
                tables[f"dim_{dim_name}"]
                .select(F.col(f"{dim_name}_key").alias(key))
                .distinct()
            )
            df = join_lookup(df, dim_keys.withColumn(f"listed_{key}", F.lit(True)), key)
        counts_by_key = (
            df.fillna(False)
            .groupBy(*map(F.expr, grain))
            .agg(
                F.count("*").alias("copies"),
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in failure_conditions.items()
                ),
            )
        )
        count_exprs = {
            "source_fact_row_count": f"abs(coalesce(sum(copies), 0) - {expected_counts[fact_name]})",
            **uniqueness_checks,
            **{name: f"sum({name})" for name in failure_conditions},
        }
        results = counts_by_key.selectExpr(
            *(
                f"coalesce({expr}, 0) AS {prefix}_{name}"
                for name, expr in count_exprs.items()
            )
        )
        return results.unpivot([], results.columns, "check_name", "failure_count")

    def nullify_unmatched(*keys: str) -> list[str]:
        return [f"if(listed_{key}, {key}, null)" for key in keys]

    plan_key_exprs = nullify_unmatched("department_key", "customer_key", "product_key")
    return union_all(
        [
            check_fact(
                "fact_actuals",
                "actual",
                _GRAIN_KEYS,
                ["transaction_id"],
                {"transaction_pk_unique": _SURPLUS_ROWS},
                required_dimensions=f"NOT ({_REQUIRED_KEYS_MATCHED}) OR amount IS NULL",
                **_ORPHAN_KEY_CONDITIONS,
            ),
            check_fact(
                "fact_plan",
                "plan",
                _GRAIN_KEYS,
                ["date_key", "account_key", *plan_key_exprs, "scenario_version"],
                {"natural_grain_unique": _REPEATED_KEYS},
                required_dimensions=f"NOT ({_REQUIRED_KEYS_MATCHED}) OR plan_amount IS NULL",
                versions_valid="scenario_version NOT IN ('Budget', 'Forecast')",
                **_ORPHAN_KEY_CONDITIONS,
            ),
            check_fact(
                "fact_opportunities",
                "pipeline",
                (
                    "created_date_key",
                    "expected_close_date_key",
                    "customer_key",
                    "product_key",
                ),
                ["opportunity_id"],
                {"opportunity_pk_unique": _SURPLUS_ROWS},
                required_dimensions="customer_key IS NULL OR product_key IS NULL"
                " OR NOT (listed_created_date_key AND listed_expected_close_date_key)",
                customer_fk="NOT listed_customer_key",
                product_fk="NOT listed_product_key",
                probability_valid="probability NOT BETWEEN 0 AND 1 OR pipeline_amount < 0",
            ),
            check_fact(
                "fact_operational_kpis",
                "operational",
                ("date_key", "customer_key", "department_key"),
                [
                    "date_key",
                    "record_type",
                    *nullify_unmatched("customer_key", "department_key"),
                ],
                {"kpi_natural_grain_unique": _REPEATED_KEYS},
                required_dimensions="NOT listed_date_key"
                " OR (record_type = 'Customer' AND NOT listed_customer_key)"
                " OR (record_type = 'Department' AND NOT listed_department_key)",
                kpis_nonnegative=f"least({', '.join(KPI_MEASURES)}) < 0",
            ),
            tables["dim_customer"].selectExpr(
                "'customer_dimension_pk_unique' AS check_name",
                "count(*) - count(DISTINCT customer_id) AS failure_count",
            ),
        ]
    )
