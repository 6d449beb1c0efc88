from __future__ import annotations

import os
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.session import scratch_path
from tallyhouse.sources import schemas
from tallyhouse.sources.snapshots import Attempt
from tallyhouse.streaming import opex_alerts
from tallyhouse.streaming.commentary_screen import CommentaryScreeningJob
from tallyhouse.streaming.live_customers import (
    CUSTOMER_MONTHS,
    CustomerProfitabilityJob,
)
from tallyhouse.streaming.live_pnl import MonthlyPnlJob
from tallyhouse.streaming.opex_alerts import OpexAlertsJob
from tests.builders import customer, draft, kpi, plan_line, posting
from tests.helpers import collect_sorted_rows


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "landing"), str(tmp_path / "target")


@pytest.fixture
def deliver(tmp_path):
    file_ids = count()

    def write_landing_file(table_name, *records):
        path = tmp_path / "landing" / table_name / f"{next(file_ids)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                records, to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
            ),
            path,
        )
        return path

    return write_landing_file


@pytest.mark.parametrize("published_first", [False, True])
def test_processes_exactly_once_on_crash_before_or_after_publish(
    model_of, folders, deliver, monkeypatch, published_first
):
    master_data = model_of().master
    original_publish = Attempt.publish
    first = posting("2024-01", "Fees", 100)
    invalid = posting("2024-13", "Fees", 1)
    second = posting("2024-02", "Fees", 10)

    def simulate_crash(pending, **metadata):
        if published_first:
            original_publish(pending, **metadata)
        raise ConnectionError("made-up outage")

    deliver("erp_transactions", first)
    MonthlyPnlJob(master_data, *folders).catch_up()
    deliver("erp_transactions", first, second, invalid)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Attempt, "publish", simulate_crash)
        MonthlyPnlJob(master_data, *folders).catch_up()
    backdated_file = deliver(
        "erp_transactions", second, invalid, posting("2024-01", "Hosting", -40)
    )
    os.utime(backdated_file, (1e9, 1e9))
    job = MonthlyPnlJob(master_data, *folders)
    job.catch_up()

    assert collect_sorted_rows(
        job.result(), "period", "posting_count", "revenue", "gross_margin_pct"
    ) == [
        ("2024-01", 2, 100, 0.6),
        ("2024-02", 1, 10, 1.0),
    ]
    assert collect_sorted_rows(job.store.current().read("quarantine"), "reason") == [
        ("unknown_period",)
    ]


def test_customer_streams_can_arrive_in_either_order(model_of, folders, deliver):
    tickets_kpi = kpi("2024-01", "A", support_tickets=3)
    deliver(
        "operational_kpis", tickets_kpi, kpi("2024-02", "A"), kpi("2024-01", "unlisted")
    )
    job = CustomerProfitabilityJob(
        model_of(crm_customers=[customer("A", "West")]).master, *folders
    )
    job.catch_up()
    february_paths = job.store.current().paths(CUSTOMER_MONTHS, ["2024-02"])

    deliver("operational_kpis", tickets_kpi)
    deliver("erp_transactions", posting("2024-01", "Fees", 100, "A"))
    job = CustomerProfitabilityJob(
        model_of(crm_customers=[customer("A", "East")]).master, *folders
    )
    job.catch_up()
    assert collect_sorted_rows(
        job.result(), "period", "region", "revenue", "support_tickets"
    ) == [
        ("2024-01", "East", 100, 3),
        ("2024-02", "West", 0, None),
    ]
    assert job.store.current().paths(CUSTOMER_MONTHS, ["2024-02"]) == february_paths


def test_single_row_rewrites_one_bucket_and_cleans_up_scratch_tables(
    spark, model_of, folders, deliver
):
    customer_ids = [f"C{n}" for n in range(20)]
    master_data = model_of(crm_customers=list(map(customer, customer_ids))).master
    deliver(
        "erp_transactions",
        *(posting("2024-01", "Fees", 10, customer_id) for customer_id in customer_ids),
    )
    job = CustomerProfitabilityJob(master_data, *folders, buckets=4)
    job.catch_up()
    paths_before = set(job.store.current().paths(CUSTOMER_MONTHS))
    scratch_dir = os.path.dirname(scratch_path(spark, "probe"))
    scratch_before = os.listdir(scratch_dir)

    deliver("erp_transactions", posting("2024-01", "Fees", 1, "C7"))
    CustomerProfitabilityJob(master_data, *folders, buckets=9).catch_up()
    paths_after = set(job.store.current().paths(CUSTOMER_MONTHS))
    assert (len(paths_after), len(paths_after - paths_before)) == (4, 1)
    revenue = collect_sorted_rows(job.result(), "customer_id", "revenue")
    assert revenue == sorted(
        (customer_id, 10 + (customer_id == "C7")) for customer_id in customer_ids
    )
    assert os.listdir(scratch_dir) == scratch_before


def test_new_posting_recomputes_only_affected_plan_line(
    extracts_of, folders, deliver, monkeypatch
):
    plan_lines = [
        plan_line("2024-01", account, -100) for account in ("Software", "Travel")
    ]
    job = OpexAlertsJob(extracts_of(epm_plan=plan_lines)["epm_plan"], *folders)
    accounts = ("Software", "Travel", "Unwatched")
    deliver(
        "erp_transactions", *(posting("2024-01", account, -200) for account in accounts)
    )
    job.catch_up()

    recomputed_rows = []
    original_running_total = opex_alerts.with_running_total

    def running_total_spy(spending_df, *args):
        recomputed_rows.extend(collect_sorted_rows(spending_df, "account"))
        return original_running_total(spending_df, *args)

    monkeypatch.setattr(opex_alerts, "with_running_total", running_total_spy)
    deliver(
        "erp_transactions",
        *(posting("2024-01", account, -1) for account in accounts[1:]),
    )
    job.catch_up()
    assert recomputed_rows == [("Travel",)] * 2
    assert collect_sorted_rows(job.result(), "account", "final_spend") == [
        ("Software", 200),
        ("Travel", 201),
    ]

    uncompacted = job.store.current()
    compacted = job.store.compact()
    assert [
        len(snapshot.paths(opex_alerts.SPENDING))
        for snapshot in (uncompacted, compacted)
    ] == [2, 1]
    assert collect_sorted_rows(
        compacted.read(opex_alerts.SPENDING)
    ) == collect_sorted_rows(uncompacted.read(opex_alerts.SPENDING))


def test_late_postings_update_and_retract_alert(extracts_of, folders, deliver):
    plan_df = extracts_of(epm_plan=[plan_line("2024-01", "Software", -100)])["epm_plan"]
    job = OpexAlertsJob(plan_df, *folders)

    def post_and_collect_alerts(day, spend):
        overrides = {
            "transaction_id": f"day {day}",
            "recorded_at": datetime(2024, 1, day),
        }
        deliver("erp_transactions", posting("2024-01", "Software", -spend, **overrides))
        job.catch_up()
        return collect_sorted_rows(
            job.result(), "transaction_id", "spend_at_breach", "final_spend"
        )

    assert post_and_collect_alerts(20, 105) == [("day 20", 105, 105)]
    assert post_and_collect_alerts(25, -50) == [("day 20", 105, 55)]
    assert post_and_collect_alerts(10, 110) == [("day 10", 110, 165)]
    assert post_and_collect_alerts(5, -120) == []


def test_flagged_draft_is_quarantined_once(spark, folders, deliver):
    # Synthetic commentary that contains a numeric claim.
    flagged = draft(1, executive_summary="Revenue grew by 12 percent this month.")
    job = CommentaryScreeningJob(spark, *folders)
    for drafts in ([flagged, flagged], [flagged, draft(2)]):
        deliver("commentary_drafts", *drafts)
        job.catch_up()
    assert [row[2:] for row in collect_sorted_rows(job.result())] == [(2, 1, 0, 1)]
    assert collect_sorted_rows(job.store.current().read("quarantine"), "draft_id") == [
        (1,)
    ]


def test_backfill_splits_history_into_batches_without_sorting(spark, model_of, folders):
    master_data = model_of(
        erp_transactions=[posting("2024-01", "Fees", n) for n in range(5)]
    ).master
    status_store = spark._jsparkSession.sharedState().statusStore()
    result_df = MonthlyPnlJob(master_data, *folders).backfill(
        master_data.extracts, deliveries=2
    )
    assert collect_sorted_rows(result_df, "posting_count", "revenue") == [(5, 10)]

    executions = status_store.executionsList().takeRight(50)
    plans = (
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    )
    (split_plan,) = (
        plan for plan in plans if "AS instalment" in plan and folders[0] in plan
    )
    assert "Sort" not in split_plan
    assert "spark.sql.maxConcurrentOutputFileWriters" not in spark.conf.getAll
