"""Build the management pack: a templated report of the latest KPIs that makes no causal claims."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import column, gross_margin, totals
from tallyhouse.functions.periods import add_periods
from tallyhouse.functions.text import display_value, first_matching_label
from tallyhouse.operators.evidence import issue_evidence
from tallyhouse.operators.executive import COMPANY_NAME, Marts
from tallyhouse.operators.expenses import STRUCTURAL_OVERRUN, expense_line_name
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans import pack_wording
from tallyhouse.plans.model import FinanceModel
from tallyhouse.plans.warehouse import StoredMarts
from tallyhouse.session import scratch_path, union_all
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

PACK_FILE = "insight-pack.md"
STATEMENTS_TABLE = "statements"

# The marts that the pack quotes. Yearly totals and support workload only add context.
_QUOTED_MARTS = (
    "executive_kpis",
    "margin_bridge",
    "customer_portfolio",
    "regional_scorecard",
    "opex_management",
    "scenario_analysis",
    "issue_register",
)
_CONTEXT_MARTS = ("monthly_pnl", "customer_profitability_monthly")

# A figure's unit is inferred from its name suffix and defaults to currency.
_UNIT_SUFFIX_PATTERNS = {
    "percentage": "(_pct|_share|mix_change)$",
    "basis_points": "_bps$",
    "ratio": "coverage$",
    "count": "(_rank|_months_6|_tickets|_hours)$",
}


def build_pack_statements(model: FinanceModel) -> DataFrame:
    """Return one row per pack statement, with raw and formatted figures.

    The latest period or year is determined separately for each mart. All rankings sort nulls
    last and break ties by subject, ascending.
    """
    marts = model.tables(*_QUOTED_MARTS, *_CONTEXT_MARTS)
    statements = union_all(
        [
            *_company_statements(marts),
            *_underperformance_statements(marts),
            *_outlook_statements(marts),
        ]
    )

    def format_figure(figure: Column, value: Column) -> Column:
        inferred_unit = first_matching_label(
            {
                unit: figure.rlike(pattern)
                for unit, pattern in _UNIT_SUFFIX_PATTERNS.items()
            }
        )
        return display_value(
            value, F.coalesce("unit", inferred_unit, F.lit("currency"))
        )

    return statements.withColumn(
        "shown", F.transform_values("figures", format_figure)
    ).drop("unit")


def extract_pack_figures(statements: DataFrame) -> DataFrame:
    """Return the unrounded value of every figure that the pack quotes from an executive mart."""
    quoted = statements.filter(F.col("section").isin(*_QUOTED_MARTS))
    return quoted.select(
        "section", "subject", F.explode("figures").alias("figure", "value")
    )


def write_insight_pack(model: FinanceModel, target: str) -> Snapshot:
    """Publish the pack as a single Markdown file, along with its source statements table."""
    pending = SnapshotStore(model.spark, target).rebuild()
    statements = pending.write(STATEMENTS_TABLE, build_pack_statements(model))
    topic_order = F.array_position(F.lit(list(pack_wording.TOPICS)), F.col("topic"))
    sort_keys = (
        topic_order,
        "rank",
        "labels.issue_type",
        "labels.entity_name",
        "subject",
    )
    pending.write_document(
        PACK_FILE, _render_markdown(statements.orderBy(*sort_keys).toLocalIterator())
    )
    return pending.publish()


def insight_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts, write the pack, and return the figures that it quotes."""
    pack = write_insight_pack(
        StoredMarts.begin(spark, folder), scratch_path(spark, "pack")
    )
    return extract_pack_figures(pack.read(STATEMENTS_TABLE))


def _company_statements(marts: Marts) -> Iterator[DataFrame]:
    kpis = marts["executive_kpis"]
    yield _build_statements(
        "headline", _filter_latest_period(kpis), F.lit(COMPANY_NAME)
    )

    prior_kpis = kpis.filter(
        F.col("period") == kpis.select(add_periods(F.max("period"), -6)).scalar()
    )
    yield _build_statements("earlier_coverage", prior_kpis, F.lit("Six months earlier"))

    yearly_totals = marts["monthly_pnl"].groupBy("year").agg(*totals("revenue", "cogs"))
    last_two_years = (
        yearly_totals.withColumns(gross_margin()).orderBy(F.desc("year")).limit(2)
    )
    yield _build_statements("year", last_two_years, "year")

    products = _filter_latest_period(marts["margin_bridge"], "year").filter(
        "dimension_type = 'Product'"
    )
    top_gainers = top_n_per_group(
        products, ["year"], [F.desc("mix_change"), "member_name"], 2
    )
    yield _build_statements("product", top_gainers, "member_name", rank="position")


def _underperformance_statements(marts: Marts) -> Iterator[DataFrame]:
    customers = _filter_latest_period(marts["customer_portfolio"], "year")
    worst_customer = _select_min_row(customers, "margin_change_bps", "customer_id")
    yield _build_statements("customer", worst_customer, "customer_id")

    service_totals = (
        marts["customer_profitability_monthly"]
        .join(worst_customer, ["year", "customer_id"], "semi")
        .groupBy("customer_id", "customer_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support_tickets", "implementation_hours")
            )
        )
    )
    yield _build_statements("customer_service", service_totals, "customer_id")

    regions = _filter_latest_period(marts["regional_scorecard"])
    yield _build_statements(
        "region", _select_min_row(regions, "forecast_accuracy_pct", "region"), "region"
    )

    expense_lines = _filter_latest_period(marts["opex_management"]).withColumn(
        "line", expense_line_name()
    )
    overruns = expense_lines.filter(F.col("classification") == STRUCTURAL_OVERRUN)
    yield _build_statements(
        "overrun", _select_min_row(overruns, "forecast_variance", "line"), "line"
    )


def _outlook_statements(marts: Marts) -> Iterator[DataFrame]:
    yield _build_statements(
        "scenario", marts["scenario_analysis"], "scenario_name", rank="display_order"
    )

    issues = issue_evidence(_filter_latest_period(marts["issue_register"]))
    yield _build_statements(
        "issue", issues, "issue_id", rank="if(severity = 'High', 1, 2)", unit="unit"
    )


def _filter_latest_period(mart: DataFrame, period_col: str = "period") -> DataFrame:
    return mart.filter(F.col(period_col) == mart.select(F.max(period_col)).scalar())


def _select_min_row(df: DataFrame, figure: str, subject: str) -> DataFrame:
    return df.orderBy(F.asc_nulls_last(figure), subject).limit(1)


def _build_statements(
    topic_name: str,
    df: DataFrame,
    subject: Column | str,
    rank: str = "0",
    unit: str = "null",
) -> DataFrame:
    """Project a topic's rows to the statement schema. ``unit`` overrides the inferred units."""
    topic = pack_wording.TOPICS[topic_name]

    def build_map(columns: Iterable[str], data_type: str) -> Column:
        entries = ", ".join(f"'{name}', {data_type}({name})" for name in columns)
        return F.expr(f"map({entries})")

    return df.select(
        F.lit(topic_name).alias("topic"),
        F.lit(topic.mart).alias("section"),
        column(subject).cast("string").alias("subject"),
        F.expr(rank).alias("rank"),
        build_map(topic.labels, "string").alias("labels"),
        build_map(topic.figures, "double").alias("figures"),
        F.expr(unit).alias("unit"),
    )


def _render_markdown(statements: Iterable[Row]) -> Iterator[str]:
    """Render the statements lazily, so a long issue list is never held in memory."""

    def get_template_fields(statement: Row) -> dict[str, str]:
        fields = statement.labels | statement.shown
        return {name: "n/a" if text is None else text for name, text in fields.items()}

    by_topic = groupby(statements, attrgetter("topic"))
    return pack_wording.render(
        (topic, map(get_template_fields, rows)) for topic, rows in by_topic
    )
