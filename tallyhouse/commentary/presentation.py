"""Turning cited ids into the packet's own records, so no shown figure comes from the writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.commentary.packets import join_packet_fields
from tallyhouse.functions.arrays import lookup_by_key, or_empty
from tallyhouse.functions.text import display_value, surround

# The fields shown of each kind of record, its id first.
DISPLAY_FIELDS = {
    "evidence": ("evidence_id", "metric", "value", "unit"),
    "issues": ("issue_id", "issue_type", "severity", "entity_name"),
}


def citable_records() -> dict[str, Column]:
    """What :func:`cited` needs of a packet; reversed, because a repeated id's last item counts."""
    facts = {}
    for kind, fields in DISPLAY_FIELDS.items():
        facts[f"{kind}_records"] = F.reverse(
            F.arrays_zip(*(f"{kind}.{name}" for name in fields))
        )
        facts[f"{kind}_keys"] = F.reverse(f"{kind}.{fields[0]}")
    return facts


def resolve_citations(ids: Column, kind: str) -> Column:
    """The ``evidence`` or ``issues`` with these ids, in cited order; unknown ids are left out."""
    found = F.transform(
        or_empty(ids), lambda one: lookup_by_key(f"{kind}_records", f"{kind}_keys", one)
    )
    return F.array_compact(found)


def resolve_insights(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """One row per insight of each distinct draft whose packet exists, with what it cites."""
    prose = ("summary", "business_implication", "recommended_follow_up")
    lean = F.transform(
        "top_insights", lambda insight: insight.dropFields(*prose)
    ).alias("insights")
    distinct = drafts.select("draft_id", "packet_id", lean).dropDuplicates(["draft_id"])

    evidence_ids = F.col("insight.evidence_ids")
    issue_ids = F.col("insight.issue_ids")
    citations = F.size(or_empty(evidence_ids)) + F.size(or_empty(issue_ids))
    return (
        join_packet_fields(distinct, packets, citable_records())
        .select("*", F.posexplode("insights").alias("at", "insight"))
        .filter("period IS NOT NULL AND insight IS NOT NULL")
        .withColumn("evidence", resolve_citations(evidence_ids, "evidence"))
        .withColumn("issues", resolve_citations(issue_ids, "issues"))
        .select(
            "draft_id",
            (F.col("at") + 1).alias("insight_no"),
            "insight.insight_id",
            "insight.title",
            "period",
            "evidence",
            "issues",
            (citations - F.size("evidence") - F.size("issues")).alias(
                "unresolved_count"
            ),
        )
    )


def markdown() -> Column:
    """A valid draft as Markdown. It needs the packet's ``period`` and :func:`citable_records`."""

    def figures(ids: Column) -> Column:
        def line(item: Column) -> Column:
            shown = F.coalesce(
                display_value(item["value"], item["unit"]), F.lit("not available")
            )
            label = surround("", item["metric"], ":")
            return F.concat_ws(
                " ", label, shown, surround("(`", item["evidence_id"], "`)")
            )

        return F.transform(resolve_citations(ids, "evidence"), line)

    def insight_section(insight: Column) -> Column:
        return _join_paragraphs(
            F.format_string(
                "## %s (%s priority)", insight["title"], insight["priority"]
            ),
            insight["summary"],
            surround("**Why it matters.** ", insight["business_implication"]),
            _format_bullet_list(
                "**Verified figures**", figures(insight["evidence_ids"])
            ),
            _format_bullet_list("**Follow up**", insight["recommended_follow_up"]),
        )

    return _join_paragraphs(
        surround("# Finance commentary for ", F.col("period")),
        F.col("executive_summary"),
        F.transform("top_insights", insight_section),
        _format_bullet_list("## What is known", figures(F.col("known_facts"))),
        _format_bullet_list("## Open questions", F.col("unresolved_questions")),
        _format_bullet_list("## Next steps", F.col("recommended_actions")),
        _format_bullet_list("## Basis and limits", F.col("confidence_notes")),
    )


def _join_paragraphs(*parts: Column) -> Column:
    return F.concat_ws("\n\n", *parts)


def _format_bullet_list(heading: str, items: Column) -> Column:
    """A headed list, or null if there are no items."""
    listed = F.concat_ws("\n- ", F.lit(f"{heading}\n"), items)
    return F.nullif(listed, F.lit(f"{heading}\n"))
