"""Entry points that run each commentary step on a folder of review packets and drafts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.commentary import (
    drafting,
    field_rules,
    guardrails,
    packets,
    presentation,
    release,
)
from tallyhouse.commentary.evaluation import evaluate_writers
from tallyhouse.commentary.writers import RecordedWriter, get_configured_writer
from tallyhouse.session import scratch_path
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import SnapshotStore


def _load_drafts_and_packets(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, folder)
    return extracts["commentary_drafts"], extracts["review_packets"]


def trust_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each packet is fit for commentary: controls pass, marts exist and totals reconcile."""
    return packets.check_packet_trust(Extracts(spark, folder)["review_packets"])


def entity_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct entities referenced by each packet."""
    return packets.extract_entities(Extracts(spark, folder)["review_packets"])


def evidence_display(spark: SparkSession, folder: str) -> DataFrame:
    """Format each evidence value for display."""
    return packets.format_evidence(Extracts(spark, folder)["review_packets"])


def commentary_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each draft against the commentary format and list its invalid fields."""
    return field_rules.check_fields(Extracts(spark, folder)["commentary_drafts"])


def guardrail_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find citations of issues, evidence or entities that are not in the draft's packet."""
    return guardrails.check_references(*_load_drafts_and_packets(spark, folder))


def guardrail_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Find insights that understate or overstate the severity of the issues they cite."""
    return guardrails.check_priorities(*_load_drafts_and_packets(spark, folder))


def guardrail_prose(spark: SparkSession, folder: str) -> DataFrame:
    """Find text fields that make numeric or causal claims."""
    return guardrails.check_prose(Extracts(spark, folder)["commentary_drafts"])


def commentary_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the ids cited by each insight to their evidence and issue records."""
    return presentation.resolve_insights(*_load_drafts_and_packets(spark, folder))


def commentary_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release the drafts that pass every check, and return each draft's published status."""
    store = SnapshotStore(spark, scratch_path(spark, "commentary"))
    audit = release.release_commentary(
        *_load_drafts_and_packets(spark, folder), store
    ).read("audit")
    return audit.select(
        "draft_id", "packet_id", "period", "status", "published_insights"
    )


def commentary_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the configured writer on each trusted packet with issues and validate its drafts."""
    extracts = Extracts(spark, folder)
    writer = get_configured_writer(
        spark, recorded=lambda: RecordedWriter(_filter_unit_replies(extracts))
    )
    return drafting.generate_commentary(extracts["review_packets"], writer)


def writer_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each writer's recorded replies fail parsing, violate a guardrail or pass."""
    extracts = Extracts(spark, folder)
    return evaluate_writers(_filter_unit_replies(extracts), extracts["review_packets"])


def _filter_unit_replies(extracts: Extracts) -> DataFrame:
    return extracts["writer_replies"].filter("subject = 'unit'")
