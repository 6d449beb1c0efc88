from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.commentary.writers import TemplateWriter
from tallyhouse.plans import warehouse as jobs
from tallyhouse.plans.evidence_package import PACKAGE_FILE, write_evidence_package
from tallyhouse.plans.executive_commentary import comment_on_latest_month
from tallyhouse.plans.exports import export_analyses, export_marts, count_exported_rows
from tallyhouse.plans.insight_pack import PACK_FILE, write_insight_pack
from tallyhouse.settings import Scenario, Settings, Thresholds
from tallyhouse.sources.snapshots import SnapshotStore
from tests import clean_books
from tests.builders import opportunity
from tests.helpers import collect_sorted_rows


@pytest.fixture
def own_warehouse(clean_warehouse, tmp_path) -> str:
    return str(shutil.copytree(clean_warehouse, tmp_path / "warehouse"))


def test_clean_data_passes_all_controls_and_produces_every_issue_type(
    spark, clean_warehouse
):
    warehouse = jobs.open_warehouse(spark, clean_warehouse, stored_controls=True)
    result_counts_df = warehouse.controls.groupBy("control_layer", "result").count()
    assert collect_sorted_rows(result_counts_df) == [
        ("V1", "PASS", 25),
        ("V2", "PASS", 18),
    ]
    assert collect_sorted_rows(
        warehouse.issue_register.filter("period = '2025-12'"), "issue_id"
    ) == [
        ("ISS-CONCENTRATION-202512",),
        ("ISS-CUSTOMER-2025-CUST01",),
        ("ISS-FORECAST-202512-WEST",),
        ("ISS-MARGIN-202512",),
        ("ISS-OPEX-202512-ENGINEERING-SOFTWARE",),
        ("ISS-PIPELINE-202512",),
    ]


def test_strict_build_keeps_previous_snapshot_on_control_failure(
    spark, own_warehouse, folder_of
):
    tables = clean_books.tables()
    tables["crm_opportunities"].append(
        opportunity("2024-01", 5, "CUST01", probability=2)
    )
    with pytest.raises(jobs.ControlsFailed) as error:
        jobs.build_warehouse(spark, folder_of(**tables), own_warehouse)
    assert error.value.failed == ["pipeline_probability_valid"]
    assert jobs.open_warehouse(spark, own_warehouse).fact_opportunities.count() == 48


def test_fact_modified_after_build_fails_validation_and_blocks_commentary(
    spark, own_warehouse, clean_folder, tmp_path, capsys
):
    snapshot_update = SnapshotStore(spark, own_warehouse).update()
    facts_df = snapshot_update.read("fact_actuals")
    is_target_row = F.col("transaction_id") == facts_df.first().transaction_id
    modified_df = facts_df.withColumn(
        "amount", F.col("amount") + F.when(is_target_row, 100).otherwise(0)
    )
    snapshot_update.write("fact_actuals", modified_df)
    version = snapshot_update.publish().version

    assert (
        main(["validate", clean_folder, own_warehouse, str(tmp_path / "report")]) == 1
    )
    message = capsys.readouterr().err
    assert (
        "actual_fact_mart_reconciliation, actual_source_fact_reconciliation" in message
    )
    report = SnapshotStore(spark, str(tmp_path / "report")).current()
    assert collect_sorted_rows(
        report.read("control_totals").filter("NOT reconciled"), "measure"
    ) == [("Actuals",)]
    assert snapshot_update.store.current().version == version

    reopened_warehouse = jobs.open_warehouse(spark, own_warehouse)
    actuals = reopened_warehouse.reconciliation.filter("measure = 'Actuals'").first()
    assert (actuals.fact_total - actuals.source_total, actuals.repeated_total) == (
        100,
        0,
    )
    with pytest.raises(jobs.ControlsFailed, match="Actuals"):
        comment_on_latest_month(
            reopened_warehouse, TemplateWriter(), str(tmp_path / "out")
        )
    assert not (tmp_path / "out" / "commentary").exists()
    refusals_df = (
        SnapshotStore(spark, str(tmp_path / "out" / "refusals"))
        .current()
        .read("refusals")
    )
    assert collect_sorted_rows(refusals_df, "status") == [
        ("trusted_data_validation_failed",)
    ]


def test_missing_duplicated_or_modified_rows_fail_corresponding_controls(
    spark, own_warehouse, clean_folder, tmp_path
):
    snapshot_update = SnapshotStore(spark, own_warehouse).update()
    opportunities_df = snapshot_update.read("fact_opportunities").withColumn(
        "probability", F.lit(2)
    )
    invalid_keys = {"transaction_id": F.lit("same"), "customer_key": F.lit(-1)}
    drop_condition = (
        "period = '2024-01' AND account = 'Hosting' AND customer_id <=> 'CUST01'"
    )
    snapshot_update.write(
        "fact_opportunities", opportunities_df.union(opportunities_df)
    )
    snapshot_update.write(
        "fact_operational_kpis", snapshot_update.read("fact_operational_kpis").limit(0)
    )
    snapshot_update.write(
        "fact_actuals", snapshot_update.read("fact_actuals").withColumns(invalid_keys)
    )
    snapshot_update.write(
        "finance_monthly",
        snapshot_update.read("finance_monthly").filter(f"NOT ({drop_condition})"),
    )
    snapshot_update.publish()

    assert (
        main(["validate", clean_folder, own_warehouse, str(tmp_path / "report")]) == 1
    )
    controls_df = (
        SnapshotStore(spark, str(tmp_path / "report")).current().read("controls")
    )
    assert dict(
        collect_sorted_rows(
            controls_df.filter("result = 'FAIL'"), "check_name", "failure_count"
        )
    ) == {
        "actual_transaction_pk_unique": 599,
        "actual_customer_fk": 600,
        "actual_fact_mart_reconciliation": 1,
        "pipeline_source_fact_row_count": 48,
        "pipeline_opportunity_pk_unique": 48,
        "pipeline_probability_valid": 96,
        "operational_source_fact_row_count": 288,
    }


def test_empty_extracts_produce_empty_warehouse_and_outputs(spark, folder_of, tmp_path):
    settings = Settings(
        thresholds=Thresholds(min_coverage=0.5),
        scenarios=(Scenario("Flat", 1, 0, 0, 0),),
    )
    target = str(tmp_path / "warehouse")
    jobs.build_warehouse(spark, folder_of(), target, settings, strict=False)
    warehouse = jobs.open_warehouse(spark, target, stored_controls=True)
    assert warehouse.settings == settings
    assert warehouse.snapshot.read("thresholds").first().min_coverage == 0.5

    for export, output_count in ((export_analyses, 14), (export_marts, 20)):
        counts_df = count_exported_rows(export(warehouse, str(tmp_path / "exports")))
        assert collect_sorted_rows(counts_df, "row_count") == [(0,)] * output_count
    pack = write_insight_pack(warehouse, str(tmp_path / "pack")).read_document(
        PACK_FILE
    )
    assert pack.count("Nothing to report.") == 8
    published = write_evidence_package(warehouse, str(tmp_path / "evidence"))
    package = json.loads(published.read_document(PACKAGE_FILE))
    assert (package["period"], package["evidence"]) == (None, [])
    assert "v2_marts_nonempty" in package["trust"]["failed_controls"]
