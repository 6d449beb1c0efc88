"""Commentary release: publish only drafts that are based on trusted data and pass validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.commentary import guardrails, presentation
from tallyhouse.commentary.field_rules import invalid_fields
from tallyhouse.commentary.packets import join_packet_fields, with_trust_flags
from tallyhouse.functions.arrays import or_empty
from tallyhouse.functions.text import first_matching_label, matching_labels, surround
from tallyhouse.session import map_concurrently, materialize
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

RELEASED = "released"
UNKNOWN_PACKET = "unknown_packet"
UNTRUSTED = "trusted_data_validation_failed"
NO_ISSUES = "no_priority_issues"
MALFORMED = "provider_generation_failed"
GUARDRAIL_FAILED = "business_guardrail_failed"

NO_ISSUES_NOTICE = (
    "All controls passed and no issue met the priority rules, so there is no commentary. "
    "The regular finance review continues."
)

_AUDIT_COLUMNS = ("draft_id", "packet_id", "period", "writer", "drafted_at", "status")


def with_refusal_reasons(packets: DataFrame) -> DataFrame:
    """Add the ``refusal`` status that blocks commentary on a packet, if any, and its reasons."""
    no_issues = F.size(or_empty("issues")) == 0
    refusal = first_matching_label({UNTRUSTED: ~F.col("trusted"), NO_ISSUES: no_issues})
    reasons = F.concat(
        _prefix_with_kind("failed_control", F.col("failed_controls")),
        _prefix_with_kind("unreconciled", F.col("failed_measures")),
        matching_labels({"marts_missing": F.expr("marts_present IS NOT TRUE")}),
    )
    return with_trust_flags(packets).withColumns(
        {"refusal": refusal, "refusal_reasons": reasons}
    )


def validate_drafts(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Validate each draft, adding its ``status``, its ``violations`` and its packet's records.

    The first failing check sets the status, in this order: packet exists, packet is trusted,
    packet has issues, reply parses, field rules, guardrails.
    ``violation_kinds`` holds the sorted, distinct kinds of violation in the draft itself.
    """
    if "unreadable" not in drafts.columns:
        drafts = drafts.withColumn("unreadable", F.lit(None).cast("string"))
    packet_fields = {
        "refusal": F.col("refusal"),
        "refusal_reasons": F.col("refusal_reasons"),
        **guardrails.citable_ids(),
        **guardrails.issue_severities(),
        **presentation.citable_records(),
    }
    # Skip the remaining checks once a draft has failed one.
    checked_drafts = (
        join_packet_fields(drafts, with_refusal_reasons(packets), packet_fields)
        .withColumn(
            "broken_fields", F.when(F.col("refusal").isNull(), invalid_fields())
        )
        .withColumn(
            "breaches",
            F.when(F.array_size("broken_fields") == 0, _guardrail_violations()),
        )
    )
    status = F.coalesce(
        F.when(F.col("period").isNull(), UNKNOWN_PACKET),
        "refusal",
        F.when(F.size("broken_fields") > 0, MALFORMED),
        F.when(F.size("breaches") > 0, GUARDRAIL_FAILED),
        F.lit(RELEASED),
    )
    parse_failed = (status == MALFORMED) & F.col("unreadable").isNotNull()
    violations = (
        F.when(status == UNTRUSTED, F.col("refusal_reasons"))
        .when(parse_failed, F.array("unreadable"))
        .when(
            status == MALFORMED,
            _prefix_with_kind("broken_field", F.col("broken_fields")),
        )
        .when(status == GUARDRAIL_FAILED, F.col("breaches.text"))
        .otherwise(F.array())
    )
    kinds = (
        F.when(
            status == MALFORMED,
            F.array(F.coalesce("unreadable", F.lit("broken_fields"))),
        )
        .when(
            status == GUARDRAIL_FAILED, F.sort_array(F.array_distinct("breaches.kind"))
        )
        .otherwise(F.array())
    )
    result_columns = {
        "status": status,
        "violations": violations,
        "violation_kinds": kinds,
    }
    return checked_drafts.withColumns(result_columns)


def release_commentary(
    drafts: DataFrame, packets: DataFrame, store: SnapshotStore
) -> Snapshot:
    """Validate the drafts not yet in ``store`` and publish the results atomically.

    Decisions are final, so reruns are idempotent; a corrected draft needs a new id. Tables:

    * ``audit``: every draft with its period, writer, drafting time and status.
    * ``insights``, ``insight_issues``, ``insight_evidence``, ``texts``: the released content.
    * ``diagnostics``: the status and violations of every rejected draft.
    * ``notices``: a standard notice for each trusted packet without issues.
    """
    update = store.update()

    def new_rows(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.join(update.read(table), key, "anti") if table in update else df

    validated = validate_drafts(
        new_rows(drafts.dropDuplicates(["draft_id"]), "audit", "draft_id"), packets
    )
    is_released = F.col("status") == RELEASED
    decisions = materialize(
        validated.select(
            *_AUDIT_COLUMNS,
            "violations",
            "violation_kinds",
            F.when(is_released, F.transform("top_insights", _with_cited_records)).alias(
                "insights"
            ),
            F.when(is_released, presentation.markdown()).alias("markdown"),
        ),
        "decisions",
    )

    insights = decisions.select(
        "draft_id", "period", F.posexplode("insights").alias("at", "insight")
    ).selectExpr("draft_id", "at + 1 AS insight_no", "period", "insight.*")
    no_issue_packets = with_refusal_reasons(packets).filter(
        F.col("refusal") == NO_ISSUES
    )
    published_count = F.zeroifnull(F.array_size("insights"))
    tables = {
        "audit": decisions.select(
            *_AUDIT_COLUMNS, published_count.alias("published_insights")
        ),
        "insights": insights.drop("issues", "evidence"),
        "insight_issues": insights.select("draft_id", "insight_no", F.inline("issues")),
        "insight_evidence": insights.select(
            "draft_id", "insight_no", F.inline("evidence")
        ),
        "texts": decisions.filter(is_released).select("draft_id", "period", "markdown"),
        "diagnostics": decisions.filter(~is_released).select(
            *_AUDIT_COLUMNS, "violations", "violation_kinds"
        ),
        "notices": new_rows(no_issue_packets, "notices", "packet_id").select(
            "packet_id", "period", F.lit(NO_ISSUES_NOTICE).alias("notice")
        ),
    }
    map_concurrently(
        store.spark, lambda name: update.append(name, tables[name]), tables
    )
    return update.publish()


def _with_cited_records(insight: Column) -> Column:
    evidence = presentation.resolve_citations(insight["evidence_ids"], "evidence")
    issues = presentation.resolve_citations(insight["issue_ids"], "issues")
    return insight.withField("evidence", evidence).withField("issues", issues)


def _guardrail_violations() -> Column:
    """Return a draft's violations as structs of ``guardrail``, ``kind`` and display ``text``."""

    def format_violation(
        guardrail: str, finding: Column, kind: Column, detail_key: str
    ) -> Column:
        location = F.when(
            finding["insight_no"] > 0, surround("insight ", finding["insight_no"])
        )
        text = F.concat_ws(": ", location, kind, finding[detail_key])
        return F.struct(
            F.lit(guardrail).alias("guardrail"), kind.alias("kind"), text.alias("text")
        )

    def format_violations(guardrail: str, findings: Column) -> Column:
        return F.transform(
            findings,
            lambda item: format_violation(
                guardrail, item, item["violation"], guardrail
            ),
        )

    def find_prose_violations(text_field: Column) -> Column:
        kinds = matching_labels(guardrails.detect_claims(text_field["text"]))
        return F.transform(
            kinds, lambda kind: format_violation("prose", text_field, kind, "field")
        )

    return F.concat(
        format_violations("reference", guardrails.reference_violations()),
        format_violations("priority", guardrails.priority_violations()),
        F.flatten(F.transform(guardrails.draft_text_fields(), find_prose_violations)),
    )


def _prefix_with_kind(kind: str, names: Column) -> Column:
    return F.transform(
        or_empty(names), lambda name: F.concat_ws(": ", F.lit(kind), name)
    )
