"""Build the evidence package: all supporting data for commentary on the latest month.

Its size is bounded by design (a few dozen metrics and at most ``issue_limit`` issues), so the
document is assembled on the driver after Spark has selected its rows.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.commentary import packets
from tallyhouse.functions.text import display_value
from tallyhouse.operators import evidence, priorities
from tallyhouse.plans.model import EXECUTIVE_MARTS, FinanceModel
from tallyhouse.plans.warehouse import StoredMarts, Warehouse
from tallyhouse.session import (
    literal_table,
    materialize,
    run_concurrently,
    scratch_path,
    union_all,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

PACKAGE_FILE = "evidence-package.json"
EVIDENCE_TABLE = "evidence"


def write_evidence_package(
    warehouse: StoredMarts,
    output_path: str,
    issue_limit: int = priorities.MAX_PRIORITY_ISSUES,
) -> Snapshot:
    """Publish the package as a single JSON document, along with a table of its evidence.

    If the data fails any controls, the package is still written but is marked as untrusted.
    """
    warehouse.snapshot.require(*EXECUTIVE_MARTS)
    spark = warehouse.spark
    marts = warehouse.tables(*EXECUTIVE_MARTS)
    period, trust_status = run_concurrently(
        spark,
        lambda: _get_latest_period(warehouse),
        lambda: get_trust_status(warehouse),
    )

    scored_df = priorities.score_issues(
        marts["issue_register"].filter(F.col("period") == period)
    )
    priorities_df = priorities.select_priorities(scored_df, ["period"], issue_limit)
    issues_df = materialize(evidence.issue_evidence(priorities_df), "priority-issues")
    metrics_df = union_all(
        [
            evidence.kpi_evidence(marts, period),
            evidence.focus_evidence(marts, period, warehouse.settings.focus_region),
            evidence.scenario_evidence(marts),
        ]
    )
    lineage_cols = {
        "source_mart": F.lit("issue_register"),
        "source_column": F.lit("actual_value"),
    }
    evidence_df = metrics_df.unionByName(
        issues_df.withColumns(lineage_cols).select(*metrics_df.columns)
    ).withColumns(
        {
            "display_value": display_value("value", "unit"),
            "period": F.lit(period).cast("string"),
            "trusted": F.lit(trust_status["trusted"]),
        }
    )

    attempt = SnapshotStore(spark, output_path).rebuild()
    evidence_df = attempt.write(
        EVIDENCE_TABLE, evidence_df.filter(F.col("period").isNotNull())
    )
    package = {
        "period": period,
        "trust": trust_status,
        "priority_issues": _records(issues_df.drop("value", "unit"), "priority_rank"),
        "evidence": _records(evidence_df.drop("trusted"), "source_mart", "evidence_id"),
    }
    entities_df = packets.extract_entities(build_review_packet(spark, package)).drop(
        "packet_id"
    )
    package["entities"] = _records(entities_df, "entity_id")
    attempt.write_document(PACKAGE_FILE, [json.dumps(package, indent=2, default=str)])
    return attempt.publish()


def get_trust_status(model: FinanceModel) -> dict[str, Any]:
    """Report whether all controls pass and all measures reconcile, listing any failures."""
    controls_df, layer_totals_df = model.tables("controls", "control_totals").values()
    results = _records(controls_df, "check_name")
    measures = _records(layer_totals_df, "measure")
    layers = [result["control_layer"] for result in results]
    failed_controls = [
        result["check_name"] for result in results if result["failure_count"]
    ]
    unreconciled = [
        measure["measure"] for measure in measures if not measure["reconciled"]
    ]
    return {
        "trusted": not failed_controls and not unreconciled,
        "control_counts": {layer: layers.count(layer) for layer in sorted(set(layers))},
        "failed_controls": failed_controls,
        "control_totals": measures,
        "reconciliation_failures": unreconciled,
    }


def build_review_packet(
    spark: SparkSession, package: dict[str, Any], packet_id: int = 0
) -> DataFrame:
    """Convert a package to a single-row review packet for drafting and releasing commentary."""
    packet = {
        "packet_id": packet_id,
        "period": package["period"],
        "marts_present": True,
        "failed_controls": package["trust"]["failed_controls"],
        "totals": package["trust"]["control_totals"],
        "issues": package["priority_issues"],
        "evidence": package["evidence"],
    }
    # Company-wide totals can overflow the decimal precision used by other units' packets.
    schema = (
        schemas.TABLE_SCHEMAS["review_packets"]
        .toDDL()
        .replace("DECIMAL(18,", "DECIMAL(38,")
    )
    return literal_table(spark, [packet], schema)


def evidence_package(spark: SparkSession, folder: str) -> DataFrame:
    """Publish facts and marts, run the controls on them, and return the package's evidence."""
    warehouse = Warehouse.begin(spark, folder).publish(*EXECUTIVE_MARTS, "controls")
    evidence_df = write_evidence_package(
        warehouse, scratch_path(spark, "evidence")
    ).read(EVIDENCE_TABLE)
    return evidence_df.select(
        "evidence_id", "period", "value", "unit", "entity_id", "trusted"
    )


def evidence_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest month's weakest customer, focus region, top overrun and margin effects."""
    model = StoredMarts.begin(spark, folder)
    marts = model.tables("executive_kpis", *evidence.FOCUS_MARTS)
    evidence_df = evidence.focus_evidence(
        marts, _get_latest_period(model), model.settings.focus_region
    )
    return evidence_df.select("evidence_id", "value", "unit", "entity_id")


def _get_latest_period(model: FinanceModel) -> str | None:
    return model.executive_kpis.agg(F.max("period")).first()[0]


def _records(df: DataFrame, *sort_cols: str) -> list[dict[str, Any]]:
    records = (row.asDict() for row in df.collect())
    return sorted(records, key=lambda record: [record[name] for name in sort_cols])
