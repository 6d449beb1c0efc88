"""Tests for parsing and staging delivered files. All corrupt lines are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.ingest import ingest_lines
from tallyhouse.session import session_conf
from tallyhouse.sources.deliveries import parse_lines, read_lines
from tallyhouse.sources.snapshots import Attempt
from tests.builders import delivery
from tests.helpers import collect_by_key, collect_sorted_rows


def make_ledger_line(key="T1", day="2024-02-29", vendor="", amount="1.50") -> str:
    return f"{key},{day},2024-02,Fees,Revenue,Sales,,,{vendor},{amount}"


def test_parse_lines_assigns_first_matching_outcome(extracts_of):
    cases = {
        make_ledger_line(): "loaded",
        make_ledger_line(day="", amount='""'): "loaded",
        make_ledger_line(amount="-9999999999999999.99"): "loaded",
        "": "malformed",
        make_ledger_line() + ",": "malformed",
        make_ledger_line(vendor='5" disk'): "malformed",
        make_ledger_line(vendor='"open', amount="N/A"): "malformed",
        make_ledger_line(day="2023-02-29"): "bad_value",
        make_ledger_line(day="2024-2-9"): "bad_value",
        make_ledger_line(key="", amount="1e3"): "bad_value",
        make_ledger_line(amount="(310.00)"): "bad_value",
        make_ledger_line(amount="1.005"): "bad_value",
        make_ledger_line(amount="٣"): "bad_value",
        make_ledger_line(amount="1\n"): "bad_value",
        make_ledger_line(amount="1" + "0" * 16): "bad_value",
        make_ledger_line(key='""'): "missing_key",
    }
    lines_df = extracts_of(extract_lines=delivery(1, "erp_transactions", *cases))[
        "extract_lines"
    ]
    assert (
        dict(
            collect_sorted_rows(
                parse_lines(lines_df, "erp_transactions"), "line_text", "outcome"
            )
        )
        == cases
    )


def test_parse_lines_unquotes_text_and_preserves_content(extracts_of):
    vendors = [
        ' Zoë "Z", Ltd ',
        '"',
        '""a',
        "a\\",
        "a\r\nb",
        "\0",
        "\uffff",
        'long, "" ' * 50_000,
    ]
    quoted = ['"{}"'.format(vendor.replace('"', '""')) for vendor in vendors]
    unquoted = [" a ", "\t", "a\nb", "\\N", "a\uffffb"]
    raw_lines = [make_ledger_line(vendor=vendor) for vendor in quoted + unquoted]
    lines_df = extracts_of(extract_lines=delivery(1, "erp_transactions", *raw_lines))[
        "extract_lines"
    ]
    parsed = (
        parse_lines(lines_df, "erp_transactions")
        .orderBy("line_no")
        .select("record.*")
        .collect()
    )
    assert [row.vendor for row in parsed] == vendors + unquoted
    assert {(row.transaction_date, row.customer_id, row.amount) for row in parsed} == {
        (date(2024, 2, 29), None, Decimal("1.50"))
    }


def test_ingest_is_idempotent_after_failed_publish(extracts_of, store, monkeypatch):
    first_batch = delivery(1, "erp_transactions", make_ledger_line(), "cut") + delivery(
        2, "payroll", "x"
    )
    second_batch = delivery(3, "erp_transactions", make_ledger_line("T2"))
    combined_df = extracts_of(extract_lines=first_batch + second_batch)["extract_lines"]
    ingest_lines(extracts_of(extract_lines=first_batch)["extract_lines"], store)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Attempt, "publish")
        ingest_lines(combined_df, store)
    ingest_lines(combined_df, store)
    staged = ingest_lines(combined_df, store)

    assert collect_sorted_rows(staged.read("erp_transactions"), "transaction_id") == [
        ("T1",),
        ("T2",),
    ]
    assert collect_sorted_rows(staged.read("quarantine")) == [
        (1, 3, "erp_transactions", "cut", "malformed"),
        (2, 2, "payroll", "x", "unknown_extract"),
    ]
    assert len(collect_by_key(staged.read("load_log"), "file_id", "outcome")) == 4


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    raw_lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 2_001)
    ]
    (tmp_path / "delivery.csv").write_text("".join(f"{line}\n" for line in raw_lines))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path / "delivery.csv"), "epm_plan", 4)
        assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
            enumerate(raw_lines, start=1)
        )
