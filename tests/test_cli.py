"""Tests for CLI commands that read an input folder. Warehouse commands are tested with their outputs."""

from __future__ import annotations

import shutil

import pytest

from tallyhouse.cli import main
from tests.builders import (
    customer,
    delivery,
    draft,
    packet,
    plan_line,
    posting,
    revision,
)
from tests.helpers import collect_sorted_rows


@pytest.fixture
def source(folder_of) -> str:
    return folder_of(
        crm_customers=[customer("A")],
        erp_transactions=[
            posting("2024-01", "Fees", 5, "A"),
            posting("2030-01", "Software", -9),
        ],
        epm_plan=[plan_line("2030-01", "Software", -1)],
        plan_revisions=[revision(1, 1, "2024-01", 7)],
        extract_lines=delivery(1, "crm_customers", "B,Firm B,,,,,,,"),
        review_packets=[packet()],
        commentary_drafts=[draft()],
    )


@pytest.mark.parametrize(
    "command, table, size",
    [
        ("ingest", "crm_customers", 1),
        ("draft", "drafts", 1),
        ("release", "texts", 1),
        ("merge-revisions", "plan", 2),
        ("merge-customers", "dim_customer", 2),
    ],
)
def test_command_publishes_table_and_prints_location(
    source, store, capsys, command, table, size
):
    assert main([command, source, store.folder.root]) == 0
    assert store.current().read(table).count() == size
    stdout = capsys.readouterr().out
    assert f"  {table}: " in stdout
    assert main(["current", store.folder.root]) == 0
    assert capsys.readouterr().out == stdout


def test_settings_file_overrides_calendar(source, store, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"calendar": {"first": "2030-01", "last": "2030-12"}}')
    assert (
        main(
            [
                "refresh-totals",
                source,
                store.folder.root,
                "--settings",
                str(settings_path),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        store.current().read("monthly_totals"), "period", "amount"
    ) == [("2030-01", -9)]


def test_ingests_single_csv_file(store, tmp_path):
    csv_path = tmp_path / "customers.csv"
    csv_path.write_text('header\r\nA,"Firm, A",,,,,,,\r\n')
    assert (
        main(["ingest-file", "crm_customers", "7", str(csv_path), store.folder.root])
        == 0
    )
    staged_df = store.current().read("crm_customers")
    assert collect_sorted_rows(staged_df, "file_id", "line_no", "customer_name") == [
        (7, 2, "Firm, A")
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        ("pnl", "monthly_pnl"),
        ("customers", "customer_months"),
        ("opex-alerts", "alerts"),
        ("commentary", "daily_counts"),
    ],
)
def test_stream_processes_available_data_and_stops(source, store, tmp_path, job, table):
    landing_dir = tmp_path / "landing"
    for name in ("erp_transactions", "commentary_drafts"):
        (landing_dir / name).mkdir(parents=True)
        shutil.copy(f"{source}/{name}.parquet", landing_dir / name)
    assert main(["stream", job, source, str(landing_dir), store.folder.root]) == 0
    assert store.current().read(table).count() == 1
