"""Build, publish, open and validate the stored warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import (
    dimensions,
    facts,
    ledger,
    opportunities,
    source_controls,
)
from tallyhouse.operators.customers import PROFILE_COLUMNS
from tallyhouse.operators.fact_controls import FACT_SOURCES, stored_fact_controls
from tallyhouse.operators.mart_controls import control_report
from tallyhouse.operators.triage import Triage
from tallyhouse.plans.model import (
    EXECUTIVE_MARTS,
    MART_CONTROLS,
    SOURCE_CONTROLS,
    FinanceModel,
    table,
)
from tallyhouse.session import (
    computed_once,
    literal_table,
    map_concurrently,
    materialize,
    run_concurrently,
    scratch_path,
    union_all,
)
from tallyhouse.settings import DEFAULTS, Scenario, Settings, Thresholds
from tallyhouse.sources.extracts import AuditedExtracts, Extracts
from tallyhouse.sources.snapshots import Attempt, Snapshot, SnapshotStore

DIMENSIONS = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_department",
    "dim_account",
)
FACTS = ("fact_actuals", "fact_plan", "fact_opportunities", "fact_operational_kpis")
REJECT_TABLES = tuple(
    f"rejected_{kind}" for kind in ("actuals", "plan", "opportunities", "kpis", "lines")
)
FINANCE_MARTS = (
    "finance_monthly",
    "monthly_pnl",
    "statement_lines",
    "customer_profitability_monthly",
    "customer_years",
    "region_forecast_errors",
    "opportunity_coverage",
    "corporate_expenses",
)
_RECONCILIATION_TABLES = ("control_totals", "load_gaps", "reconciliation")
CONTROLS = (*_RECONCILIATION_TABLES, *SOURCE_CONTROLS, *MART_CONTROLS, "controls")
_READERS = {reader.__name__: reader for reader in (Extracts, AuditedExtracts)}


class ControlsFailed(RuntimeError):
    """Raised when one or more data quality controls fail."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"failed controls: {', '.join(failed_checks)}")
        self.failed = list(failed_checks)


class StoredMarts(FinanceModel):
    """A model whose tables are computed once, persisted in a snapshot and read back.

    While the snapshot is pending, each table is written on first access. A published snapshot
    is immutable: missing control tables are recomputed, and any other missing table raises
    an error.
    """

    def __init__(
        self, extracts: Extracts, snapshot: Snapshot, settings: Settings = DEFAULTS
    ):
        super().__init__(extracts, settings)
        self.snapshot = snapshot

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> StoredMarts:
        """Start a new snapshot in the store at ``target``, which defaults to a scratch path."""
        store = SnapshotStore(spark, target or scratch_path(spark, "warehouse"))
        return cls(Extracts(spark, source), store.rebuild(), settings)

    def keep(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        if name not in self.snapshot:
            if isinstance(self.snapshot, Attempt):
                return self.snapshot.write(name, build_table())
            if name in CONTROLS:
                return materialize(build_table(), name)
        return self.snapshot.read(name)

    def publish(self, *table_names: str) -> StoredMarts:
        """Write the given tables and their dependencies, then publish all tables written so far."""
        self.tables(*table_names)
        extracts = self.master.extracts
        self.snapshot = self.snapshot.publish(
            source=extracts.folder.root,
            reader=type(extracts).__name__,
            settings=asdict(self.settings),
        )
        return self

    @table
    def finance_monthly(self) -> DataFrame:
        totals = ledger.ExtractLedger(self.master).totals(
            *ledger.GRAIN_KEYS, *ledger.ATTRIBUTE_COLUMNS
        )
        return ledger.enriched_finance_monthly(totals)

    @table
    def customer_month_totals(self) -> DataFrame:
        """Monthly totals per known customer, with the remainder grouped by corporate line."""
        return self.ledger.totals(
            "period", "customer_id", *PROFILE_COLUMNS, "corporate_line"
        )

    @property
    def ledger(self) -> ledger.Ledger:
        """The ledger backed by ``finance_monthly`` if already stored, otherwise by the extracts.

        Skipping that table is cheaper when only the executive marts are needed.
        """
        if "finance_monthly" in self.snapshot:
            return ledger.SummaryLedger.of_mart(self.finance_monthly)
        return ledger.ExtractLedger(self.master)

    @property
    def customer_ledger(self) -> ledger.Ledger:
        return ledger.SummaryLedger(
            self.customer_month_totals, ["period", "customer_id"]
        )

    @property
    def expense_ledger(self) -> ledger.Ledger:
        return self.customer_ledger


class Warehouse(StoredMarts):
    """Stored marts built on a star schema of five dimensions and four fact tables."""

    @computed_once
    def triage(self) -> dict[str, Triage]:
        return {
            extract: Triage(self.master, extract) for extract in FACT_SOURCES.values()
        }

    def doubtful_rows(self, extract: str) -> DataFrame:
        return self.triage[extract].doubtful

    @table
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.settings.calendar)

    @table
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.master.members("customer_id"))

    @table
    def dim_product(self) -> DataFrame:
        return self.master.members("product_id")

    @table
    def dim_department(self) -> DataFrame:
        return self.master.members("department")

    @table
    def dim_account(self) -> DataFrame:
        return dimensions.dim_account(self.master.chart.accounts)

    @table
    def fact_actuals(self) -> DataFrame:
        return self._load(facts.fact_actuals, "erp_transactions", *facts.SURROGATE_KEYS)

    @table
    def fact_plan(self) -> DataFrame:
        return self._load(facts.fact_plan, "epm_plan", *facts.SURROGATE_KEYS)

    @table
    def fact_opportunities(self) -> DataFrame:
        keys = ("product_id", "customer_id")
        return self._load(facts.fact_opportunities, "crm_opportunities", *keys)

    @table
    def fact_operational_kpis(self) -> DataFrame:
        keys = ("department", "customer_id")
        return self._load(facts.fact_operational_kpis, "operational_kpis", *keys)

    @table
    def rejected_actuals(self) -> DataFrame:
        return self.triage["erp_transactions"].rejected

    @table
    def rejected_plan(self) -> DataFrame:
        return self.triage["epm_plan"].rejected

    @table
    def rejected_opportunities(self) -> DataFrame:
        return self.triage["crm_opportunities"].rejected

    @table
    def rejected_kpis(self) -> DataFrame:
        return self.triage["operational_kpis"].rejected

    @table
    def rejected_lines(self) -> DataFrame:
        return self.master.extracts.rejected_lines()

    @table
    def finance_monthly(self) -> DataFrame:
        fact_dfs = self.tables("fact_actuals", "fact_plan").values()
        return ledger.finance_monthly_from_facts(
            *fact_dfs, self._dimensions(*facts.SURROGATE_KEYS)
        )

    @computed_once
    def ledger(self) -> ledger.Ledger:
        return ledger.SummaryLedger.of_mart(self.finance_monthly)

    @property
    def money_facts(self) -> DataFrame:
        return ledger.union_fact_entries(self.fact_actuals, self.fact_plan)

    @computed_once
    def opportunities(self) -> DataFrame:
        dims = self._dimensions("product_id", "customer_id")
        created_period, close_period = map(
            facts.period_of_key, ("created_date_key", "expected_close_date_key")
        )
        enriched_df = facts.with_business_keys(self.fact_opportunities, dims)
        return opportunities.prepare_weighted_opportunities(
            enriched_df, created_period, close_period
        )

    @property
    def operational_kpis(self) -> DataFrame:
        kpis = self.fact_operational_kpis.withColumn(
            "period", facts.period_of_key("date_key")
        )
        return facts.with_business_keys(kpis, self._dimensions("customer_id"))

    @property
    def load_layer_controls(self) -> DataFrame:
        """Failure counts per control on the extracts, plus additional failures in the stored facts.

        A fact table should contain each distinct loadable row exactly once, so an unmodified
        table adds no failures.
        """

        def count_distinct_loadable(extract: str) -> int:
            return self.triage[extract].count_distinct_loadable()

        extract_results, fact_results = run_concurrently(
            self.spark,
            lambda: super(Warehouse, self).load_layer_controls,
            lambda: materialize(
                self._fact_controls(count_distinct_loadable), "fact-controls"
            ),
        )
        is_row_count = F.col("check_name").endswith("_row_count")
        failures = F.when(is_row_count, F.sum("failure_count")).otherwise(
            F.max("failure_count")
        )
        results = extract_results.unionByName(fact_results)
        return results.groupBy("check_name").agg(failures.alias("failure_count"))

    @property
    def stored_load_controls(self) -> DataFrame:
        """The 25 load controls on stored rows only, with row counts checked against the source."""
        fact_results, layer_totals = run_concurrently(
            self.spark,
            lambda: self._fact_controls(
                lambda extract: self.master.extracts[extract].count()
            ),
            lambda: self.control_totals,
        )
        results = fact_results.unionByName(source_controls.total_controls(layer_totals))
        return materialize(results, "stored-controls")

    def _fact_controls(self, count_expected_rows: Callable[[str], int]) -> DataFrame:
        star_tables, expected_counts = run_concurrently(
            self.spark,
            lambda: self.tables(*DIMENSIONS, *FACTS),
            lambda: map_concurrently(
                self.spark, count_expected_rows, FACT_SOURCES.values()
            ),
        )
        return stored_fact_controls(
            star_tables, dict(zip(FACT_SOURCES, expected_counts))
        )

    def members(self, key: str) -> DataFrame:
        return getattr(self, f"dim_{key.removesuffix('_id')}")

    def _load(
        self, fact: Callable[..., DataFrame], extract: str, *keys: str
    ) -> DataFrame:
        split = self.triage[extract]
        loadable_suspect_df, dims = run_concurrently(
            self.spark, lambda: split.doubtful_loadable, lambda: self._dimensions(*keys)
        )
        return fact(loadable_suspect_df, dims, split.regular)

    def _dimensions(self, *keys: str) -> facts.Dimensions:
        return dict(zip(keys, map_concurrently(self.spark, self.members, keys)))


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str,
    settings: Settings = DEFAULTS,
    strict: bool = True,
) -> Warehouse:
    """Rebuild all tables from the extracts in ``source`` and publish atomically to ``target``.

    Failed controls are stored with the snapshot; if ``strict`` they also block publishing.
    Readers see the previous snapshot until the build is published, so an interrupted build is
    safe to rerun.
    """
    warehouse = stage_warehouse(
        Extracts(spark, source, set_aside=True), target, settings, *CONTROLS
    )
    if strict:
        require_passing(warehouse.controls)
    return warehouse.publish()


def stage_warehouse(
    extracts: Extracts, target: str, settings: Settings, *extra_tables: str
) -> Warehouse:
    """Write dimensions, facts, rejects, marts and ``extra_tables`` without publishing them."""
    extracts.verify()
    pending = SnapshotStore(extracts.spark, target).rebuild()
    warehouse = Warehouse(extracts, pending, _store_settings(pending, settings))
    warehouse.tables(
        *DIMENSIONS,
        *FACTS,
        *REJECT_TABLES,
        *FINANCE_MARTS,
        *EXECUTIVE_MARTS,
        *extra_tables,
    )
    return warehouse


def open_warehouse(
    spark: SparkSession,
    target: str,
    source: str | None = None,
    stored_controls: bool = False,
) -> StoredMarts:
    """Open the published snapshot at ``target`` with the settings used to build it.

    Controls are recomputed on first access to detect changes made since the build. They read the
    extracts in ``source``, defaulting to the build's original source. Set ``stored_controls`` to
    reuse the results stored at build time instead.
    """
    snapshot = SnapshotStore(spark, target).current()
    snapshot.require("finance_monthly")
    if not stored_controls:
        data_tables = {
            name: entry
            for name, entry in snapshot.tables.items()
            if name not in CONTROLS
        }
        snapshot = replace(snapshot, tables=data_tables)
    model_cls = Warehouse if "fact_actuals" in snapshot else StoredMarts
    metadata = snapshot.notes
    reader_cls = _READERS[metadata.get("reader", Extracts.__name__)]
    extracts = reader_cls(spark, source or metadata["source"], set_aside=True)
    return model_cls(
        extracts, snapshot, Settings.from_json(json.dumps(metadata["settings"]))
    )


def audit_warehouse(
    spark: SparkSession, target: str, source: str | None = None
) -> DataFrame:
    """Run all 43 controls on the current stored tables without rebuilding or modifying them."""
    warehouse = open_warehouse(spark, target, source)
    warehouse.snapshot.require(*DIMENSIONS, *FACTS, *EXECUTIVE_MARTS)
    fact_results, *mart_results = warehouse.tables(
        "stored_load_controls", *MART_CONTROLS
    ).values()
    return control_report(fact_results, union_all(mart_results))


def write_validation_report(model: FinanceModel, target: str) -> Snapshot:
    """Publish the sorted control results and the source, fact and mart totals as CSV."""
    pending = SnapshotStore(model.spark, target).rebuild()
    controls, layer_totals = model.tables("controls", "control_totals").values()
    run_concurrently(
        model.spark,
        lambda: pending.write(
            "controls", controls.orderBy("control_layer", "check_name"), "csv"
        ),
        lambda: pending.write("control_totals", layer_totals.orderBy("measure"), "csv"),
    )
    return pending.publish()


def require_passing(controls: DataFrame) -> None:
    """Raise :class:`ControlsFailed` listing the failed controls, if there are any."""
    failed_checks = sorted(
        row.check_name for row in controls.filter("result = 'FAIL'").collect()
    )
    if failed_checks:
        raise ControlsFailed(failed_checks)


def row_counts(
    snapshot: Snapshot, table_names: Sequence[str], label_col: str = "table_name"
) -> DataFrame:
    """Read each of the given tables from the snapshot and return its row count."""
    return union_all(
        snapshot.read(name).agg(
            F.lit(name).alias(label_col), F.count("*").alias("row_count")
        )
        for name in table_names
    )


def model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, even if controls fail, and return row counts for its main tables."""
    warehouse = build_warehouse(
        spark, folder, scratch_path(spark, "warehouse"), strict=False
    )
    snapshot = warehouse.snapshot.store.current()
    return row_counts(
        snapshot, (*DIMENSIONS, *FACTS, "finance_monthly", *EXECUTIVE_MARTS)
    )


def model_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the facts and marts, and return the pass/fail results of all 43 controls."""
    warehouse = Warehouse.begin(spark, folder).publish("controls")
    return write_validation_report(warehouse, scratch_path(spark, "validation")).read(
        "controls"
    )


def fact_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the actuals fact table and its rejected rows; return the fact table."""
    return (
        Warehouse.begin(spark, folder)
        .publish("fact_actuals", "rejected_actuals")
        .fact_actuals
    )


def fact_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan fact table and its rejected rows; return the fact table."""
    return (
        Warehouse.begin(spark, folder).publish("fact_plan", "rejected_plan").fact_plan
    )


def fact_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the opportunities fact table and its rejected rows; return the fact table."""
    warehouse = Warehouse.begin(spark, folder)
    return warehouse.publish(
        "fact_opportunities", "rejected_opportunities"
    ).fact_opportunities


def fact_operational_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the KPI fact table and its rejected rows; return the fact table."""
    warehouse = Warehouse.begin(spark, folder)
    return warehouse.publish(
        "fact_operational_kpis", "rejected_kpis"
    ).fact_operational_kpis


def _store_settings(pending: Attempt, settings: Settings) -> Settings:
    """Write thresholds and scenarios as tables, and return settings with the values read back."""
    spark = pending.store.spark

    def round_trip(name: str, record_cls: type, records: Sequence) -> list:
        sql_types = {"str": "string", "int": "int", "float": "double"}
        schema = ", ".join(
            f"{field.name} {sql_types[field.type]}" for field in fields(record_cls)
        )
        stored_df = pending.write(
            name, literal_table(spark, map(asdict, records), schema)
        )
        return [record_cls(**row.asDict()) for row in stored_df.collect()]

    (thresholds,), scenarios = run_concurrently(
        spark,
        lambda: round_trip("thresholds", Thresholds, [settings.thresholds]),
        lambda: round_trip("scenarios", Scenario, settings.scenarios),
    )
    return replace(settings, thresholds=thresholds, scenarios=tuple(scenarios))
