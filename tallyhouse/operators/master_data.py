"""Reference data for the extracts: the calendar, chart of accounts and three master tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.periods import date_in_calendar, in_calendar
from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import computed_once, literal_table, materialize
from tallyhouse.settings import Calendar
from tallyhouse.sources.extracts import Extracts

MASTER_TABLES = {
    "department": "departments",
    "product_id": "product_catalog",
    "customer_id": "crm_customers",
}

# A row is loaded only if these columns match the reference data. Other unknown references become null.
REQUIRED_REFERENCES = {
    "erp_transactions": ("period", "department"),
    "epm_plan": ("period", "department", "account"),
    "crm_opportunities": (
        "created_date",
        "expected_close_date",
        "product_id",
        "customer_id",
    ),
    "operational_kpis": ("period",),
}

MAX_INLINE_ACCOUNTS = 1_000
MAX_INLINE_CATEGORIES = 16

# Maps an extract name to the rows that may have duplicate keys or fail a control, or to all its rows.
SuspectRowsProvider = Callable[[str], DataFrame]


class ChartOfAccounts:
    """Maps ledger accounts to categories, using the minimum category if an account has several.

    Postings are concentrated in a few accounts, so a shuffle on account would be heavily skewed.
    A chart verified to be small is inlined as an expression, which lets :meth:`only` push its
    filter down to the scan; a larger one is materialized and joined.
    """

    def __init__(self, postings: DataFrame, max_inline: int = MAX_INLINE_ACCOUNTS):
        self._pairs = postings.select("account", "account_category").distinct()
        self._inline: Column | None = None
        self._members = accounts_by_category = defaultdict(list)
        collected_pairs = self._pairs.head(max_inline + 1)
        has_no_nulls = all(None not in tuple(pair) for pair in collected_pairs)
        within_category_limit = (
            len({pair.account_category for pair in collected_pairs})
            <= MAX_INLINE_CATEGORIES
        )
        if (
            0 < len(collected_pairs) <= max_inline
            and has_no_nulls
            and within_category_limit
        ):
            for account, pairs in groupby(
                sorted(collected_pairs), attrgetter("account")
            ):
                accounts_by_category[next(pairs).account_category].append(account)
            account = F.col("account")
            self._inline = first_matching_label(
                {name: account.isin(ids) for name, ids in accounts_by_category.items()}
            )
            self._pairs = literal_table(
                postings.sparkSession,
                map(Row.asDict, collected_pairs),
                self._pairs.schema.toDDL(),
            )

    @computed_once
    def accounts(self) -> DataFrame:
        """One row per account, with its category and the number of categories it was posted under."""
        accounts = self._pairs.groupBy("account").agg(
            F.min("account_category").alias("account_category"),
            F.count("*").cast("int").alias("category_count"),
        )
        return materialize(accounts, "accounts") if self._inline is None else accounts

    def categorise(
        self, df: DataFrame, output_col: str = "account_category"
    ) -> DataFrame:
        """Set ``output_col`` to each row's category, or to null for an unknown account."""
        if self._inline is not None:
            return df.withColumn(output_col, self._inline)
        categories = self.accounts.select(
            "account", F.col("account_category").alias(output_col)
        )
        return join_lookup(df.drop(output_col), categories, "account")

    def only(self, df: DataFrame, category: str) -> DataFrame:
        """Filter to the rows whose account belongs to ``category``."""
        if self._inline is not None:
            return df.filter(F.col("account").isin(self._members.get(category, [])))
        category_accounts = self.accounts.filter(
            F.col("account_category") == category
        ).select("account")
        return join_lookup(df, category_accounts, "account", "semi").select(*df.columns)


class MasterData:
    """Checks referential integrity of the extracts by exact match, without trimming or case folding."""

    def __init__(self, extracts: Extracts, calendar: Calendar):
        self.extracts = extracts
        self.calendar = calendar

    @computed_once
    def chart(self) -> ChartOfAccounts:
        return ChartOfAccounts(self.extracts["erp_transactions"])

    def members(self, key: str) -> DataFrame:
        """Return the master table for ``department``, ``product_id`` or ``customer_id``."""
        return self.extracts[MASTER_TABLES[key]]

    def flag_known(
        self, df: DataFrame, *columns: str, skewed: bool = True
    ) -> DataFrame:
        """Add a ``known_<column>`` flag for each reference column. Nulls are flagged as unknown.

        Pass ``skewed=False`` for rows already aggregated by key, which need no salting.
        """
        for name in columns:
            flag_col = f"known_{name}"
            if name == "period":
                is_known = in_calendar(name, self.calendar)
            elif name.endswith("_date"):
                is_known = date_in_calendar(name, self.calendar)
            elif name == "account":
                df = self.chart.categorise(df, flag_col)
                is_known = F.col(flag_col).isNotNull()
            else:
                lookup_df = self.members(name).select(name, F.lit(True).alias(flag_col))
                if skewed:
                    df = join_lookup(df, lookup_df, name)
                else:
                    df = df.join(lookup_df, name, "left")
                is_known = F.col(flag_col).isNotNull()
            df = df.withColumn(flag_col, is_known)
        return df

    def screen(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Add a rejection ``reason`` (null if valid) to an extract, or to ``df`` with the same schema."""
        df = self.extracts[table] if df is None else df
        required_cols = REQUIRED_REFERENCES[table]
        reason = first_matching_label(
            {f"unknown_{name}": ~F.col(f"known_{name}") for name in required_cols}
        )
        return self.flag_known(df, *required_cols).select(
            *df.columns, reason.alias("reason")
        )

    def loadable(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Return the rows of an extract whose required references are known, including duplicates."""
        df = self.extracts[table] if df is None else df
        required_cols = REQUIRED_REFERENCES[table]
        all_known = " AND ".join(f"known_{name}" for name in required_cols)
        return (
            self.flag_known(df, *required_cols)
            .filter(all_known)
            .selectExpr(*df.columns)
        )

    def rejected(self, table: str, df: DataFrame | None = None) -> DataFrame:
        """Return each distinct rejected row with its ``reason`` and occurrence count (``copies``)."""
        rejected_df = self.screen(table, df).filter(F.col("reason").isNotNull())
        return rejected_df.groupBy(*rejected_df.columns).agg(
            F.count("*").alias("copies")
        )
