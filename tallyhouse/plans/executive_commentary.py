"""Executive commentary pipeline: build evidence, check trust, generate drafts, apply guardrails."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.commentary import release
from tallyhouse.commentary.drafting import generate_drafts
from tallyhouse.commentary.writers import RecordedWriter, Writer, get_configured_writer
from tallyhouse.plans.evidence_package import (
    PACKAGE_FILE,
    build_review_packet,
    write_evidence_package,
)
from tallyhouse.plans.warehouse import ControlsFailed, StoredMarts, stage_warehouse
from tallyhouse.session import literal_table, scratch_path, union_all
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import AuditedExtracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

REFUSALS_TABLE = "refusals"
_OUTCOME = (
    "period string, reply_id bigint, status string, violations array<string>, insight_no int,"
    " title string, priority string, issue_ids array<string>, evidence_id string, value double,"
    " unit string"
)


def comment_on_latest_month(
    warehouse: StoredMarts, writer: Writer, target: str
) -> Snapshot:
    """Publish the package under ``<target>/evidence`` and commentary under ``<target>/commentary``.

    The full evidence package is the writer's only input. A draft that violates a guardrail is
    stored as a diagnostic and not released. If there is no draft to validate, the reason is
    recorded in ``<target>/refusals``. If the data is untrusted, the writer is never called and
    :class:`ControlsFailed` is raised after the refusal is recorded.
    """
    package, decisions = _run_commentary_pipeline(warehouse, writer, target)
    if not package["trust"]["trusted"]:
        raise ControlsFailed(_list_trust_failures(package))
    return decisions


def executive_commentary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the audited company's warehouse and generate commentary for its latest month.

    Returns one row per insight and cited figure for a released reply, and a single row with the
    violations for any other outcome. The warehouse is published only if all controls pass. The
    company's recorded replies are validated unless the session configures another writer.
    """
    extracts = AuditedExtracts(spark, folder)
    target = scratch_path(spark, "executive-commentary")

    def create_recorded_writer() -> Writer:
        return RecordedWriter(
            extracts["writer_replies"].filter("subject = 'company'"), on="period"
        )

    writer = get_configured_writer(spark, "recorded", create_recorded_writer)
    warehouse = stage_warehouse(extracts, f"{target}/warehouse", DEFAULTS)
    package, decisions = _run_commentary_pipeline(warehouse, writer, target)
    if not package["trust"]["failed_controls"]:
        warehouse.publish()
    return build_commentary_outcomes(package, decisions)


def build_commentary_outcomes(
    package: dict[str, Any], decisions: Snapshot
) -> DataFrame:
    """Return the published decisions for a package, with the package's unrounded figures."""
    spark = decisions.store.spark
    if REFUSALS_TABLE in decisions:
        outcome_dfs = [decisions.read(REFUSALS_TABLE)]
    else:
        evidence_by_id = {item["evidence_id"]: item for item in package["evidence"]}
        figures = literal_table(
            spark,
            evidence_by_id.values(),
            "evidence_id string, value double, unit string",
        )
        citations = decisions.read("insights").withColumn(
            "evidence_id", F.explode("evidence_ids")
        )
        released = decisions.read("audit").filter(F.col("status") == release.RELEASED)
        outcome_dfs = [
            decisions.read("diagnostics").withColumn(
                "violations", F.col("violation_kinds")
            ),
            released.join(citations.drop("period"), "draft_id", "left")
            .join(F.broadcast(figures), "evidence_id", "left")
            .withColumn("violations", F.array().cast("array<string>")),
        ]
    schema_df = literal_table(spark, [], _OUTCOME)
    renamed_dfs = (df.withColumnRenamed("draft_id", "reply_id") for df in outcome_dfs)
    return union_all([schema_df, *renamed_dfs]).select(*schema_df.columns)


def _run_commentary_pipeline(
    warehouse: StoredMarts, writer: Writer, target: str
) -> tuple[dict, Snapshot]:
    spark = warehouse.spark
    evidence = write_evidence_package(warehouse, f"{target}/evidence")
    package_json = evidence.read_document(PACKAGE_FILE)
    package = json.loads(package_json)

    def publish_refusal(status: str, violations: list[str]) -> tuple[dict, Snapshot]:
        refusal = {
            **package,
            "packet_id": evidence.version,
            "status": status,
            "violations": violations,
        }
        schema = (
            "packet_id bigint, period string, status string, violations array<string>"
        )
        pending = SnapshotStore(spark, f"{target}/{REFUSALS_TABLE}").update()
        pending.append(REFUSALS_TABLE, literal_table(spark, [refusal], schema))
        return package, pending.publish()

    if not (package["trust"]["trusted"] and package["period"]):
        return publish_refusal(release.UNTRUSTED, _list_trust_failures(package))
    if not package["priority_issues"]:
        return publish_refusal(release.NO_ISSUES, [])
    packet = build_review_packet(spark, package, packet_id=evidence.version)
    drafts = generate_drafts(packet.withColumn("material", F.lit(package_json)), writer)
    if drafts.isEmpty():
        return publish_refusal(release.MALFORMED, [])
    store = SnapshotStore(spark, f"{target}/commentary")
    return package, release.release_commentary(drafts, packet, store)


def _list_trust_failures(package: dict[str, Any]) -> list[str]:
    return sorted(
        {
            *package["trust"]["failed_controls"],
            *package["trust"]["reconciliation_failures"],
        }
    )
