"""Text templates for the management pack, and the columns that each topic requires."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

Fields = dict[str, str]


class Topic(NamedTuple):
    """A statement type: its source mart, verbatim label columns and formatted figure columns."""

    mart: str
    labels: tuple[str, ...]
    figures: tuple[str, ...]


class PassageTemplate(NamedTuple):
    """A template rendered for each statement of a topic, after a lead-in that is written once."""

    topic: str
    each: str
    lead_in: str = ""


# Issues must come last: they are the only unbounded topic, so they are streamed, not buffered.
TOPICS = {
    "headline": Topic(
        "executive_kpis",
        ("period",),
        (
            "revenue",
            "revenue_yoy_pct",
            "gross_margin_pct",
            "gross_margin_yoy_bps",
            "operating_expense",
            "operating_contribution",
            "contribution_margin_pct",
            "forecast_accuracy_pct",
            "gross_amount",
            "weighted_amount",
            "coverage",
            "top_10_share",
        ),
    ),
    "earlier_coverage": Topic("executive_kpis", ("period",), ("coverage",)),
    "year": Topic("monthly_pnl", ("year",), ("revenue", "gross_margin_pct")),
    "product": Topic(
        "margin_bridge",
        ("member_name",),
        ("mix_change", "mix_effect_bps", "rate_effect_bps"),
    ),
    "customer": Topic(
        "customer_portfolio",
        ("year", "customer_name"),
        ("revenue", "revenue_rank", "gross_margin_pct", "margin_change_bps"),
    ),
    "customer_service": Topic(
        "customer_profitability_monthly",
        ("customer_name",),
        ("support_tickets", "implementation_hours"),
    ),
    "region": Topic(
        "regional_scorecard",
        ("region",),
        ("forecast_accuracy_pct", "revenue_yoy_pct", "gross_margin_pct", "coverage"),
    ),
    "overrun": Topic(
        "opex_management",
        ("line",),
        ("forecast_variance", "ytd_variance", "material_months_6"),
    ),
    "scenario": Topic(
        "scenario_analysis",
        ("scenario_name",),
        ("revenue", "gross_margin_pct", "operating_expense", "operating_contribution"),
    ),
    "issue": Topic(
        "issue_register",
        ("severity", "issue_type", "entity_name", "metric"),
        ("actual_value", "threshold"),
    ),
}

SECTIONS = {
    "KPIs": [
        PassageTemplate(
            "headline",
            "| {period} | Figure |\n"
            "| --- | ---: |\n"
            "| Revenue | {revenue} |\n"
            "| Revenue against a year before | {revenue_yoy_pct} |\n"
            "| Gross margin | {gross_margin_pct} |\n"
            "| Margin against a year before | {gross_margin_yoy_bps} |\n"
            "| Operating contribution | {operating_contribution} |\n"
            "| Contribution as a share of revenue | {contribution_margin_pct} |\n"
            "| Accuracy of the revenue forecast | {forecast_accuracy_pct} |\n"
            "| Coverage of forecast revenue | {coverage} |\n"
            "| Share of the ten largest customers | {top_10_share} |\n",
        )
    ],
    "Revenue and margin": [
        PassageTemplate(
            "year",
            "- {year}: revenue of {revenue} at a gross margin of {gross_margin_pct}.\n",
        ),
        PassageTemplate(
            "product",
            "- {member_name}: its share moved by {mix_change} of all revenue, worth "
            "{mix_effect_bps} of company margin; its own margin added {rate_effect_bps}.\n",
            "The products that gained most share:\n\n",
        ),
    ],
    "Customer": [
        PassageTemplate(
            "customer",
            "The weakest margin movement of {year} is that of {customer_name}: "
            "{margin_change_bps}, to {gross_margin_pct}. "
            "Its revenue of {revenue} has rank {revenue_rank}.\n",
        ),
        PassageTemplate(
            "customer_service",
            "Support tickets that year: {support_tickets}. "
            "Implementation hours: {implementation_hours}.\n",
        ),
    ],
    "Forecast": [
        PassageTemplate(
            "region",
            "The least accurate regional forecast is that of {region}, at {forecast_accuracy_pct}. "
            "The region shows growth of {revenue_yoy_pct}, a margin of {gross_margin_pct} "
            "and coverage of {coverage}.\n",
        )
    ],
    "Opportunities": [
        PassageTemplate(
            "headline",
            "Opportunities closing in {period} total {gross_amount}, or {weighted_amount} "
            "weighted by probability, which covers forecast revenue {coverage}.\n",
        ),
        PassageTemplate(
            "earlier_coverage",
            "Six months earlier, in {period}, coverage was {coverage}.\n",
        ),
    ],
    "Expense": [
        PassageTemplate(
            "headline", "Operating expense in {period} was {operating_expense}.\n"
        ),
        PassageTemplate(
            "overrun",
            "The largest structural overrun is {line}: {forecast_variance} against forecast in the "
            "month and {ytd_variance} in the year so far, material in {material_months_6} of the "
            "last six months.\n",
        ),
    ],
    "Scenarios": [
        PassageTemplate(
            "scenario",
            "| {scenario_name} | {revenue} | {gross_margin_pct} | {operating_expense} "
            "| {operating_contribution} |\n",
            "Set assumptions applied to the latest year's actuals; none is a prediction.\n\n"
            "| Case | Revenue | Margin | Expense | Contribution |\n"
            "| --- | ---: | ---: | ---: | ---: |\n",
        )
    ],
    "Issues": [
        PassageTemplate(
            "issue",
            "- **{severity}** {issue_type}, {entity_name}: {metric} is {actual_value} "
            "against a limit of {threshold}.\n",
        )
    ],
}


def render(statements: Iterable[tuple[str, Iterator[Fields]]]) -> Iterator[str]:
    """Yield the pack as Markdown chunks. Expects statements grouped in :data:`TOPICS` order."""
    by_topic: dict[str, Iterable[Fields]] = {}
    for topic, rows in statements:
        if topic == "issue":
            by_topic[topic] = rows
            break
        by_topic[topic] = list(rows)

    yield "# Management pack\n\nMeasured figures in fixed wording. The pack says what, not why.\n"
    for heading, templates in SECTIONS.items():
        yield f"\n## {heading}\n"
        templates_with_data = [
            template for template in templates if template.topic in by_topic
        ]
        for template in templates_with_data:
            yield f"\n{template.lead_in}"
            yield from map(template.each.format_map, by_topic[template.topic])
        if not templates_with_data:
            yield "\nNothing to report.\n"
