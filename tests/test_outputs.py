"""Test exports, the management pack, the evidence package and commentary on a stored warehouse."""

from __future__ import annotations

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.commentary.guardrails import CAUSAL_PHRASES
from tallyhouse.plans import exports
from tallyhouse.plans.evidence_package import PACKAGE_FILE, write_evidence_package
from tallyhouse.plans.insight_pack import PACK_FILE
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.session import session_conf
from tallyhouse.sources.snapshots import SnapshotError, SnapshotStore
from tests.clean_books import SPECIAL_CHARS_NAME
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_sorted_rows,
    run_sql_spec,
)


@pytest.fixture
def run(clean_warehouse, store):
    def run_command(command, *options):
        assert main([command, clean_warehouse, store.folder.root, *options]) == 0
        return store.current()

    return run_command


def list_part_files(snapshot, table_name) -> list[Path]:
    (folder,) = snapshot.paths(table_name)
    return sorted(Path(folder).glob("part-*"))


def test_exported_analyses_match_sql_specs(run, clean_folder):
    snapshot = run("export-analyses")
    for name in exports.ANALYSIS_SORT_KEYS:
        assert_same_rows(
            snapshot.read(f"{name}.csv").collect(), run_sql_spec(clean_folder, name)
        )


def test_mart_exports_are_sorted_and_replaced_on_rerun(spark, run, clean_folder):
    run("export-marts")
    with session_conf(spark, LARGE_DATA_CONF):
        snapshot = run("export-marts")
    for name in exports.MART_SORT_KEYS:
        expected = run_sql_spec(clean_folder, name)
        assert_same_rows(snapshot.read(f"{name}.csv").collect(), expected)
        assert_same_rows(snapshot.read(f"{name}.parquet").collect(), expected)

    expected_ids = [f"CUST{number:02d}" for number in range(1, 13)] * 2
    csv_parts = [
        file.read_text("utf-8")
        for file in list_part_files(snapshot, "customer_portfolio.csv")
    ]
    records = [
        record for text in csv_parts for record in csv.DictReader(text.splitlines())
    ]
    assert len(csv_parts) > 1
    assert [record["customer_id"] for record in records] == expected_ids
    assert (records[0]["customer_name"], records[0]["margin_change_bps"]) == (
        SPECIAL_CHARS_NAME,
        "",
    )
    parquet_files = list_part_files(snapshot, "customer_portfolio.parquet")
    assert pq.read_table(parquet_files)["customer_id"].to_pylist() == expected_ids
    assert (
        pq.read_metadata(parquet_files[0]).row_group(0).column(0).compression == "ZSTD"
    )


def test_management_pack(run):
    pack = run("insight-pack").read_document(PACK_FILE)
    assert re.findall("^## (.*)", pack, re.MULTILINE) == [
        "KPIs",
        "Revenue and margin",
        "Customer",
        "Forecast",
        "Opportunities",
        "Expense",
        "Scenarios",
        "Issues",
    ]
    for expected_text in (
        "| Revenue | $85.8K |",
        "- 2024: revenue of $936.0K at a gross margin of 70.0%.\n- 2025: revenue of $1.0M",
        f"{SPECIAL_CHARS_NAME}: -3,000 bps, to 40.0%",
        "Support tickets that year: 12. Implementation hours: 1,200.",
        "Engineering / Software: -$30.0K against forecast",
    ):
        assert expected_text in pack
    issues = re.findall(r"^- \*\*(\w+)\*\* (.*?),", pack, re.MULTILINE)
    assert len(issues) == 6
    assert issues == sorted(issues)
    assert not any(phrase in pack.lower() for phrase in CAUSAL_PHRASES)


def test_evidence_package_has_referential_integrity(run):
    package = json.loads(
        run("evidence", "--issue-limit", "4").read_document(PACKAGE_FILE)
    )
    assert package["trust"]["trusted"]
    assert package["trust"]["control_counts"] == {"V1": 25, "V2": 18}

    evidence_by_id = {item["evidence_id"]: item for item in package["evidence"]}
    entity_ids = [entity["entity_id"] for entity in package["entities"]]
    assert entity_ids == sorted({item["entity_id"] for item in package["evidence"]})
    assert evidence_by_id["REVENUE"]["display_value"] == "$85.8K"
    assert evidence_by_id["FOCUS_CUSTOMER_REVENUE"]["entity_name"] == SPECIAL_CHARS_NAME
    scores = [issue["priority_score"] for issue in package["priority_issues"]]
    assert len(scores) == 4
    assert scores == sorted(scores, reverse=True)
    for issue in package["priority_issues"]:
        assert evidence_by_id[issue["evidence_id"]]["entity_id"] == issue["entity_id"]


def test_evidence_package_requires_all_marts(spark, clean_warehouse, store):
    warehouse = open_warehouse(spark, clean_warehouse)
    del warehouse.snapshot.tables["opportunity_stages"]
    with pytest.raises(SnapshotError, match="opportunity_stages"):
        write_evidence_package(warehouse, store.folder.root)


def test_commentary_is_released_for_trusted_warehouse(spark, run, store):
    run("comment")
    snapshot = SnapshotStore(spark, store.folder.path("commentary")).current()
    assert collect_sorted_rows(snapshot.read("audit"), "period", "status") == [
        ("2025-12", "released")
    ]
    assert "Revenue: $85.8K (`REVENUE`)" in snapshot.read("texts").first().markdown


def test_command_fails_cleanly_on_unpublished_warehouse(spark, tmp_path, capsys):
    assert main(["insight-pack", str(tmp_path), str(tmp_path / "pack")]) == 1
    assert "lacks" in capsys.readouterr().err
