"""Check Spark physical plans for the optimizations that keep jobs fast on large inputs."""

from __future__ import annotations

import re

import pytest

from tallyhouse.commentary import reports as commentary
from tallyhouse.operators import ranking
from tallyhouse.operators.ledger import GRAIN_KEYS, ATTRIBUTE_COLUMNS
from tallyhouse.plans import reports
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import materialize, session_conf
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Attempt
from tests.helpers import get_executed_plan


@pytest.fixture
def plan_of(spark, sample_data):
    def get_job_plan(job, broadcast_threshold="10MB"):
        conf = {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        }
        with session_conf(spark, conf):
            return get_executed_plan(job(spark, str(sample_data / "sf0.01")))

    return get_job_plan


def find_ledger_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*erp_transactions\.parquet.*", plan)


def test_pnl_pushes_down_period_filter_and_prunes_columns(plan_of):
    (scan,) = find_ledger_scans(plan_of(reports.monthly_pnl))
    assert "In(period," in scan
    assert not re.search("vendor|customer_id|recorded_at|transaction_date", scan)


@pytest.mark.parametrize(
    "job, pushed",
    [
        (reports.opex_management, "In(account,"),
        (reports.variance_drivers, "In(account,"),
        (reports.profitability_movers, "GreaterThanOrEqual(period,2024-01)"),
    ],
)
def test_category_and_year_filters_are_pushed_down(plan_of, monkeypatch, job, pushed):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    # Ranking materializes its input, so the ledger scan does not appear in the final plan.
    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    plans.append(plan_of(job))
    (scan,) = find_ledger_scans(plans[0])
    assert pushed in scan


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_concentration,
        reports.variance_drivers,
        reports.margin_bridge,
        reports.measures_cube,
        reports.measures_by_region,
        reports.approx_top_counterparties,
    ],
)
def test_ledger_is_scanned_once_without_cross_joins_or_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert len(find_ledger_scans(plan)) == 1
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_concentration,
        reports.variance_drivers,
        reports.issue_priorities,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job))


def test_issue_register_deduplicates_ledger_once(spark, sample_data, monkeypatch):
    plans, original_write = [], Attempt.write

    def write_spy(pending, name, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(pending, name, df)

    monkeypatch.setattr(Attempt, "write", write_spy)
    reports.issue_register(spark, str(sample_data / "sf0.001"))
    assert len(re.findall(r"FileScan parquet \[transaction_id", "".join(plans))) == 1


def test_large_customer_dimension_attributes_are_not_grouping_keys(plan_of):
    def aggregate_with_attributes(spark, folder):
        return FinanceModel(Extracts(spark, folder)).ledger.totals(
            *GRAIN_KEYS, *ATTRIBUTE_COLUMNS
        )

    plan = plan_of(aggregate_with_attributes, broadcast_threshold="1000")
    assert len(re.findall(r"Aggregate\(.*partial_sum", plan)) == 1
    assert not re.search(r"Aggregate\(keys=\[[^]]*customer_name", plan)


def test_large_customer_dimension_uses_sort_merge_join_after_aggregation(plan_of):
    plan = plan_of(reports.issue_forecast, broadcast_threshold="1500")
    _, join_subtree = re.split(r"SortMergeJoin \[customer_id", plan)
    assert re.search(r"HashAggregate\(keys=\[customer_id.*partial_sum", join_subtree)


@pytest.mark.parametrize(
    "job",
    [commentary.trust_gate, commentary.entity_catalog, commentary.evidence_display],
)
def test_packet_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)
