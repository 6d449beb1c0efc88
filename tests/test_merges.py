"""Tests that incremental jobs are idempotent, order-independent and match a full rebuild."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import (
    customer_updates,
    late_postings,
    ledger_snapshots,
    rolling_forecast,
)
from tallyhouse.sources.snapshots import Snapshot
from tests.builders import customer, delivery, plan_line, posting, revision
from tests.helpers import collect_sorted_rows


def test_late_postings_rewrite_only_affected_partitions(model_of, store):
    close_time = datetime(2024, 3, 5)
    late_time = datetime(2024, 9, 1)
    duplicate = posting("2024-01", "Fees", 5, recorded_at=close_time)
    postings = [
        posting("2024-01", "Fees", 100),
        posting("2024-02", "Fees", 200),
        duplicate,
        duplicate,
    ]
    master = model_of(
        erp_transactions=[
            *postings,
            posting("2024-08", "Fees", None, recorded_at=late_time),
        ]
    ).master
    before = late_postings.refresh_totals(master, store, close_time)
    after = late_postings.refresh_totals(master, store)
    assert collect_sorted_rows(
        late_postings.compute_restatements(before, after).drop("account", "department")
    ) == [
        ("2024-01", 100, 105, 1, True, True),
        ("2024-02", 200, 200, 0, False, False),
        ("2024-08", 0, 0, 1, True, False),
    ]
    assert late_postings.refresh_totals(master, store).tables == after.tables
    assert (
        late_postings.refresh_totals(master, store, close_time).tables == after.tables
    )


def test_duplicate_and_backdated_postings_are_counted_once(model_of, store):
    initial_posting = posting("2024-01", "Fees", 100, recorded_at=datetime(2024, 2, 1))
    late_postings.refresh_totals(
        model_of(erp_transactions=[initial_posting]).master, store
    )
    new_postings = [
        posting("2024-01", "Fees", 20, recorded_at=datetime(2024, 1, 15)),
        posting("2024-01", "Fees", 3, recorded_at=datetime(2024, 3, 1)),
    ]
    master = model_of(
        erp_transactions=[initial_posting, initial_posting, *new_postings]
    ).master
    totals_df = late_postings.refresh_totals(master, store).read(
        late_postings.TOTALS_TABLE
    )
    assert collect_sorted_rows(totals_df, "amount", "posting_count") == [(123, 3)]


def test_apply_delivery_reads_only_affected_partitions(extracts_of, store, monkeypatch):
    def apply_postings(*postings):
        delivery_df = extracts_of(erp_transactions=postings)["erp_transactions"]
        return late_postings.apply_delivery(delivery_df, store)

    duplicate = posting("2024-01", "Fees", 100)
    apply_postings(duplicate, posting("2024-02", "Fees", 200))
    partitions_read = []
    original_paths = Snapshot.paths
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "paths",
            lambda *args: partitions_read.append(args[2]) or original_paths(*args),
        )
        after = apply_postings(duplicate, posting("2024-01", "Fees", 1))
    assert partitions_read == [["2024-01"]] * 2
    totals_df = after.read(late_postings.TOTALS_TABLE)
    assert collect_sorted_rows(totals_df, "period", "amount") == [
        ("2024-01", 101),
        ("2024-02", 200),
    ]


def test_ledger_snapshot_preserves_all_posting_columns(model_of, store):
    master = model_of(
        erp_transactions=[posting("2024-01", "Fees", 5, "A", vendor="V")]
    ).master
    published = ledger_snapshots.publish_ledger(
        ledger_snapshots.get_valid_postings(master), store
    )
    stored_df = published.read(ledger_snapshots.POSTINGS_TABLE)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        master.extracts["erp_transactions"]
    )


def test_merge_keeps_latest_revision_regardless_of_batch_order(extracts_of, store):
    extracts = extracts_of(
        epm_plan=[
            plan_line(f"2024-0{n}", "Fees", amount)
            for n in "123"
            for amount in (1, 1, 2)
        ],
        plan_revisions=[
            revision(1, 20, "2024-01", 0, withdrawn=True),
            revision(2, 20, "2024-02", 50),
            revision(3, 20, "2024-02", 60),
            revision(4, 10, "2024-01", 70),
            revision(5, 10, "2024-02", 80),
            revision(6, 10, "../odd", None),
        ],
    )
    rolling_forecast.store_plan(extracts["epm_plan"], store)
    for batch_filter in ("revision_id <= 3", "revision_id > 3", "revision_id = 2"):
        rolling_forecast.merge_revisions(
            extracts["plan_revisions"].filter(batch_filter), store
        )
    merged_df = rolling_forecast.read_plan(store)
    assert collect_sorted_rows(
        merged_df, "period", "forecast_amount", "revision_id", "change"
    ) == [
        ("../odd", 0, 6, "inserted"),
        ("2024-02", 60, 3, "updated"),
        ("2024-03", 3, None, "kept"),
    ]


def test_customer_upsert_preserves_surrogate_keys_and_ignores_replayed_files(
    extracts_of, store
):
    extracts = extracts_of(
        crm_customers=[customer("M"), customer("N")],
        # The "N,cut" line is deliberately truncated so that it fails to parse.
        extract_lines=delivery(
            1, "crm_customers", "Z,Zed,,,,,,,", "M,Old,,,,,,,", "N,cut"
        )
        + delivery(
            2,
            "crm_customers",
            "M,New,,,,,,,",
            "A,Ay,,,,,,,",
            "N,Firm N,Growth,West,,,,,",
        ),
    )
    lines_df = extracts["extract_lines"]
    initial = customer_updates.store_customers(extracts["crm_customers"], store)
    for file_id in (1, 2, 1):
        merged = customer_updates.upsert_customers(
            lines_df.filter(F.col("file_id") == file_id), store
        )
    changes_df = customer_updates.customer_changes(initial, merged)
    assert collect_sorted_rows(
        changes_df, "customer_key", "customer_name", "region", "change"
    ) == [
        (1, "New", None, "updated"),
        (2, "Firm N", "West", "kept"),
        (3, "Zed", None, "inserted"),
        (4, "Ay", None, "inserted"),
    ]
    assert collect_sorted_rows(merged.read("quarantine"), "line_text", "outcome") == [
        ("N,cut", "malformed")
    ]


@pytest.fixture
def sound(model_of):
    amounts = (("2024-01", 10), ("2024-02", 20), ("2024-02", None), ("2024-13", 5))
    postings = [posting(period, "Fees", amount) for period, amount in amounts]
    return ledger_snapshots.get_valid_postings(
        model_of(erp_transactions=postings * 2).master
    )


def test_rejected_and_unpublished_snapshots_are_not_visible_to_readers(sound, store):
    def read_current_totals():
        return collect_sorted_rows(ledger_snapshots.period_totals(store.current()))

    ledger_snapshots.publish_ledger(sound.filter("period = '2024-01'"), store)
    with pytest.raises(
        ledger_snapshots.SnapshotValidationError, match="repeated transaction ids: 2"
    ):
        ledger_snapshots.publish_ledger(sound.unionByName(sound), store)
    ledger_snapshots.stage_ledger(sound, store)
    assert read_current_totals() == [("2024-01", 1, 10)]
    ledger_snapshots.publish_ledger(sound, store)
    assert read_current_totals() == [("2024-01", 1, 10), ("2024-02", 1, 20)]


def test_audit_detects_missing_posting_and_marks_snapshot_untrusted(sound, store):
    ledger_snapshots.publish_ledger(sound, store)
    assert ledger_snapshots.audit_ledger(sound, store).notes["trusted"]
    tampered_snapshot = store.update()
    tampered_snapshot.write("postings", sound.filter("period = '2024-01'"))
    assert ledger_snapshots.find_validation_errors(tampered_snapshot.publish())

    audited = ledger_snapshots.audit_ledger(sound, store)
    assert not audited.notes["trusted"]
    assert collect_sorted_rows(audited.read("audit")) == [
        ("2024-01", "Fees", 10, 10, 10, True),
        ("2024-02", "Fees", 20, 0, 20, False),
    ]
