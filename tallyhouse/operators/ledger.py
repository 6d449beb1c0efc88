"""Aggregate actuals, budget and forecast to the grain each mart requires.

Postings and plan lines are unioned and aggregated rather than joined. Keys present on only
one side and null customers or products therefore need no special handling, and partial
aggregation runs before the shuffle, even when the ledger is skewed toward one customer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import MONEY, fast_money_sums, plan_variances
from tallyhouse.functions.periods import in_years, year_of
from tallyhouse.operators.dimensions import statement_line
from tallyhouse.operators.facts import SURROGATE_KEYS, Dimensions, period_of_key
from tallyhouse.operators.joins import fits_broadcast, join_lookup
from tallyhouse.operators.master_data import MASTER_TABLES, MasterData
from tallyhouse.operators.spreading import distinct_rows, repartition_for_grouping
from tallyhouse.session import materialize, union_all

GRAIN_KEYS = ("period", "account", "department", "customer_id", "product_id")

# Aggregated rows are narrower and fewer than the input entries, so they need fewer partitions.
_SUM_DENSITY = 0.5
# Plan lines have no ID, date or time columns, so plan files hold more rows than posting files.
_PLAN_DENSITY = 3

# Dimension attributes available through each business key.
DIMENSION_ATTRIBUTES = {
    "account": ("account_category",),
    "department": ("functional_group",),
    "product_id": ("product_name", "revenue_stream"),
    "customer_id": (
        "customer_name",
        "segment",
        "region",
        "industry",
        "account_owner",
        "status",
    ),
}
ATTRIBUTE_COLUMNS = tuple(
    name for names in DIMENSION_ATTRIBUTES.values() for name in names
)


def _corporate_line(
    has_customer: Column, has_product: Column, category: Column, *line: Column
) -> Column:
    """Return a (department, account) struct for OpEx with no customer or product, else null."""
    return F.when(~has_customer & ~has_product & (category == "OpEx"), F.struct(*line))


# Attributes derived from other columns. Each maps to the business key of its first source column.
DERIVED_ATTRIBUTES: dict[str, tuple[Sequence[str], Callable[..., Column]]] = {
    "year": (["period"], year_of),
    "statement_line": (["account_category"], statement_line),
    "has_customer": (["customer_id"], F.isnotnull),
    "has_product": (["product_id"], F.isnotnull),
    "corporate_line": (
        ["has_customer", "has_product", "account_category", "department", "account"],
        _corporate_line,
    ),
}

# Row-level SQL expression summed for each measure, based on amounts and account category.
POSTED_MEASURES = {
    "actual_amount": "actual_amount",
    "revenue": "if(account_category = 'Revenue', actual_amount, null)",
    "cogs": "if(account_category = 'COGS', actual_amount, null)",
    "operating_expense": "if(account_category = 'OpEx', actual_amount, null)",
    "posting_count": "posting_count",
    "revenue_posting_count": "if(account_category = 'Revenue', posting_count, null)",
}
PLANNED_MEASURES = {
    "budget_amount": "budget_amount",
    "forecast_amount": "forecast_amount",
    "budget_revenue": "if(account_category = 'Revenue', budget_amount, null)",
    "forecast_revenue": "if(account_category = 'Revenue', forecast_amount, null)",
}
MEASURES = POSTED_MEASURES | PLANNED_MEASURES


class Ledger(ABC):
    """Loaded postings and plan lines. Customers and products not in master data count as null."""

    @abstractmethod
    def totals(self, *group_by: str, posted_only: bool = False) -> DataFrame:
        """Sum all measures, returning one row per group that has a posting or a plan line.

        ``group_by`` accepts grain keys, dimension attributes and derived attributes. With
        ``posted_only`` the plan is not read. Unused measures are pruned, and filters on
        ``group_by`` columns are pushed below the aggregation.
        """

    @abstractmethod
    def within(self, years: Sequence[int] = (), category: str | None = None) -> Ledger:
        """Return a ledger filtered at scan time to a ``years`` range and account ``category``."""

    def customer_totals(self, *group_by: str, posted_only: bool = True) -> DataFrame:
        """Return :meth:`totals` by customer, excluding null and unmatched customers."""
        totals = self.totals("customer_id", *group_by, posted_only=posted_only)
        return totals.filter(F.col("customer_id").isNotNull())

    def summarised(self, *grain: str) -> SummaryLedger:
        """Materialize totals at ``grain`` so marts can share them without rescanning the ledger."""
        return SummaryLedger(materialize(self.totals(*grain), "ledger"), grain)


class ExtractLedger(Ledger):
    """Ledger backed by the source extracts, reading only the columns a grain requires.

    With ``plan_amounts=False`` the plan supplies only key combinations. Duplicates are then
    harmless, so the deduplication shuffle is skipped, but using a plan measure raises an error.
    """

    def __init__(self, master: MasterData, plan_amounts: bool = True):
        self._master = master
        self._plan_amounts = plan_amounts
        self._loadable = master.loadable

    def within(self, years: Sequence[int] = (), category: str | None = None) -> Ledger:
        def load_filtered(table: str) -> DataFrame:
            df = self._loadable(table).filter(in_years("period", years))
            return self._master.chart.only(df, category) if category else df

        filtered_ledger = copy(self)
        filtered_ledger._loadable = load_filtered
        return filtered_ledger

    def totals(self, *group_by: str, posted_only: bool = False) -> DataFrame:
        """Sum measures, deferring dimension joins where cheap to keep aggregated rows narrow."""
        deferred_keys = [
            key
            for key in MASTER_TABLES
            if key in group_by
            and set(group_by) & set(DIMENSION_ATTRIBUTES[key])
            and (key == "customer_id" or fits_broadcast(self._master.members(key)))
        ]
        grain = [
            name
            for name in group_by
            if not any(name in DIMENSION_ATTRIBUTES[key] for key in deferred_keys)
        ]
        totals = sum_measures(self._conformed_entries(grain, posted_only), grain)
        for key in deferred_keys:
            totals = totals.join(self._listed(key, group_by), key, "left")
        return totals.selectExpr(*group_by, *_measure_columns(totals))

    def customer_totals(self, *group_by: str, posted_only: bool = True) -> DataFrame:
        """Sum by customer, joining the dimension last since unmatched IDs need not be merged.

        Totals are repartitioned by customer, as each has few rows regardless of posting volume.
        The join and any per-customer window then sort partitions that don't grow with the ledger.
        """
        grain = [
            "customer_id",
            *(name for name in group_by if _business_key_for(name) != "customer_id"),
        ]
        totals = sum_measures(self.entries(*grain, posted_only=posted_only), grain)
        totals = repartition_for_grouping(totals, "customer_id", density=_SUM_DENSITY)
        return totals.join(
            self._listed("customer_id", group_by).drop("_listed"), "customer_id"
        )

    def entries(self, *attributes: str, posted_only: bool = False) -> DataFrame:
        """Return deduplicated postings and plan lines with measures and the raw ``customer_id``."""
        master = self._master
        required_keys = {
            _business_key_for(name) for name in attributes if name != "account_category"
        }
        keys = [
            *(key for key in GRAIN_KEYS if key in required_keys),
            "account_category",
        ]

        # Postings sharing an ID are duplicates, so deduplicate on just the ID and required columns.
        postings = master.chart.categorise(self._loadable("erp_transactions"))
        entries = _postings_to_entries(
            distinct_rows(postings.select("transaction_id", *keys, "amount")), keys
        )
        if not posted_only:
            plan = master.chart.categorise(self._plan_lines())
            entries = union_all([entries, _planned(plan, keys, "forecast_amount")])

        entries = _with_measures(entries, keys, posted_only)
        if "product_id" in keys:
            entries = join_lookup(
                entries, self._listed("product_id", attributes), "product_id"
            )
            entries = _nullify_unmatched_key(entries, "product_id")
        if "functional_group" in attributes:
            departments = self._listed("department", attributes).drop("_listed")
            entries = join_lookup(entries, departments, "department")
        return _with_derived_attributes(entries, attributes)

    def _plan_lines(self) -> DataFrame:
        plan = self._loadable("epm_plan")
        if self._plan_amounts:
            return distinct_rows(plan, _PLAN_DENSITY)
        error_expr = F.raise_error("this ledger was opened without plan amounts").cast(
            MONEY
        )
        return plan.withColumn("forecast_amount", error_expr)

    def _conformed_entries(self, grain: Sequence[str], posted_only: bool) -> DataFrame:
        """Return entries with every ``grain`` column, including customer attributes."""
        entry_cols = [
            name for name in grain if _business_key_for(name) != "customer_id"
        ]
        if len(entry_cols) == len(grain):
            return self.entries(*entry_cols, posted_only=posted_only)

        entry_cols += [
            source
            for name in grain
            if name in DERIVED_ATTRIBUTES
            for source in DERIVED_ATTRIBUTES[name][0][1:]
        ]
        entry_cols = list(dict.fromkeys(entry_cols))
        entries = self.entries("customer_id", *entry_cols, posted_only=posted_only)
        customers = self._listed("customer_id", grain)
        if not fits_broadcast(customers):
            if "customer_id" in grain:
                return _with_derived_attributes(
                    self._without_strays(entries, customers), grain
                )
            # Pre-aggregate so that even the largest customer has few rows to shuffle.
            entries = sum_measures(entries, ["customer_id", *entry_cols])
        entries = _nullify_unmatched_key(
            entries.join(customers, "customer_id", "left"), "customer_id"
        )
        return _with_derived_attributes(entries, grain)

    def _without_strays(self, entries: DataFrame, customers: DataFrame) -> DataFrame:
        """Set unmatched customer IDs (usually few) to null so a single aggregation suffices."""
        postings, plan = (
            self._loadable(name) for name in ("erp_transactions", "epm_plan")
        )
        referenced_ids = (
            postings.select("customer_id").union(plan.select("customer_id")).distinct()
        )
        unmatched_ids = referenced_ids.join(
            customers, "customer_id", "anti"
        ).withColumn("_stray", F.lit(True))
        flagged = join_lookup(
            entries, materialize(unmatched_ids, "unlisted-customers"), "customer_id"
        )
        return _nullify_unmatched_key(
            flagged.withColumn("_listed", F.isnull("_stray")), "customer_id"
        )

    def _listed(self, key: str, attributes: Sequence[str]) -> DataFrame:
        attribute_cols = [
            name for name in DIMENSION_ATTRIBUTES[key] if name in attributes
        ]
        return self._master.members(key).selectExpr(
            key, *attribute_cols, "true AS _listed"
        )


class SummaryLedger(Ledger):
    """Ledger backed by materialized totals, with one row per combination of ``grain`` columns."""

    def __init__(self, summary: DataFrame, grain: Sequence[str]):
        self._summary = summary
        self._grain = set(grain)

    @classmethod
    def of_mart(cls, mart: DataFrame) -> SummaryLedger:
        """Create a ledger from a stored :func:`enriched_finance_monthly` mart."""
        return cls(_with_measures(mart, [*GRAIN_KEYS, *ATTRIBUTE_COLUMNS]), GRAIN_KEYS)

    def within(self, years: Sequence[int] = (), category: str | None = None) -> Ledger:
        category_filter = (
            F.col("account_category") == category if category else F.lit(True)
        )
        return SummaryLedger(
            self._summary.filter(in_years("period", years) & category_filter),
            self._grain,
        )

    def totals(self, *group_by: str, posted_only: bool = False) -> DataFrame:
        entries = _with_derived_attributes(self._summary, group_by)
        if posted_only:
            entries = entries.filter("posting_count > 0").drop(*PLANNED_MEASURES)
        if not self._grain <= set(group_by):
            return sum_measures(entries, group_by)
        measure_exprs = (
            f"coalesce({name}, 0) AS {name}" for name in _measure_columns(entries)
        )
        return entries.selectExpr(*group_by, *measure_exprs)


def sum_measures(entries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sum the measure columns present in ``entries`` by group. All-null measures sum to zero."""
    return entries.groupBy(*group_by).agg(*map(_sum_measure, _measure_columns(entries)))


def finance_monthly(totals: DataFrame, *kept: str) -> DataFrame:
    """Compare actuals with budget and forecast at ``GRAIN_KEYS``, their finest common grain."""
    amount_cols = ("actual_amount", "budget_amount", "forecast_amount")
    variances = plan_variances()
    return totals.withColumns(variances).select(
        *GRAIN_KEYS, *amount_cols, *variances, *kept
    )


def enriched_finance_monthly(totals: DataFrame) -> DataFrame:
    """Build :func:`finance_monthly` for storage, denormalized so marts need no dimension joins."""
    return finance_monthly(totals, *ATTRIBUTE_COLUMNS, "posting_count")


def finance_monthly_from_facts(
    actuals: DataFrame, plan: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build :func:`enriched_finance_monthly` from the star schema, aggregating before any join.

    Groups are small, so large facts are repartitioned first and aggregated once. This also keeps
    each customer-month in one file, so later customer aggregations shuffle less data.
    """
    keys = ["date_key", *SURROGATE_KEYS.values()]
    totals = sum_measures(
        repartition_for_grouping(
            union_fact_entries(actuals, plan, keys), "date_key", "customer_key"
        ),
        keys,
    )
    for business_key, attributes in DIMENSION_ATTRIBUTES.items():
        key = SURROGATE_KEYS[business_key]
        totals = totals.join(
            dimensions[business_key].select(key, business_key, *attributes), key, "left"
        )
    return enriched_finance_monthly(
        totals.withColumn("period", period_of_key("date_key"))
    )


def union_fact_entries(
    actuals: DataFrame, plan: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union the actuals and plan facts, with actual, budget and forecast amount columns."""
    plan_entries = _planned(plan, keys, "plan_amount")
    return _postings_to_entries(actuals, keys).unionByName(
        plan_entries, allowMissingColumns=True
    )


def with_category_measures(postings: DataFrame) -> DataFrame:
    """Add ``revenue``, ``cogs`` and ``operating_expense`` using each posting's own category."""
    measures = {
        name: F.expr(MEASURES[name])
        for name in ("revenue", "cogs", "operating_expense")
    }
    return postings.withColumn("actual_amount", F.col("amount")).withColumns(measures)


def _measure_columns(entries: DataFrame) -> list[str]:
    return [name for name in entries.columns if name in MEASURES]


def _sum_measure(measure: str) -> Column:
    if measure.endswith("_count"):
        return F.expr(f"coalesce(sum({measure}), 0) AS {measure}")
    return fast_money_sums(measure)[0]


def _postings_to_entries(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return postings.selectExpr(*keys, "amount AS actual_amount", "1L AS posting_count")


def _planned(plan: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Split ``amount`` into budget and forecast columns. Other scenarios keep rows with nulls."""
    return plan.selectExpr(
        *keys,
        f"if(scenario_version = 'Budget', {amount}, null) AS budget_amount",
        f"if(scenario_version = 'Forecast', {amount}, null) AS forecast_amount",
    )


def _with_measures(
    entries: DataFrame, keys: Sequence[str], posted_only: bool = False
) -> DataFrame:
    measures = POSTED_MEASURES if posted_only else MEASURES
    return entries.selectExpr(
        *keys, *(f"{expr} AS {name}" for name, expr in measures.items())
    )


def _nullify_unmatched_key(entries: DataFrame, key: str) -> DataFrame:
    return entries.withColumn(key, F.when(F.col("_listed"), F.col(key))).drop("_listed")


def _business_key_for(attribute: str) -> str:
    """Return the business key that an attribute depends on."""
    if attribute in DERIVED_ATTRIBUTES:
        return _business_key_for(DERIVED_ATTRIBUTES[attribute][0][0])
    for key in GRAIN_KEYS:
        if attribute == key or attribute in DIMENSION_ATTRIBUTES.get(key, ()):
            return key
    raise ValueError(f"the ledger has no attribute {attribute!r}")


def _with_derived_attributes(
    entries: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    for name in attributes:
        if name in DERIVED_ATTRIBUTES and name not in entries.columns:
            source_cols, compute = DERIVED_ATTRIBUTES[name]
            entries = _with_derived_attributes(entries, source_cols).withColumn(
                name, compute(*map(F.col, source_cols))
            )
    return entries
