"""Large inputs get more tasks and not larger ones, and the results stay the same."""

from __future__ import annotations

import re

import pytest

from tallyhouse.modelling.history import monthly_revenue
from tallyhouse.operators import spreading
from tallyhouse.plans import reports, rolling_forecast
from tallyhouse.session import input_bytes, session_conf
from tallyhouse.sources.extracts import Extracts
from tests.builders import customer, plan_line, posting
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql_spec,
)


@pytest.fixture(autouse=True)
def small_shares(spark, monkeypatch):
    share = 1024 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(spreading, "INPUT_BYTES_PER_TASK", share)


@pytest.fixture
def assert_spread_and_right(spark, messy_folder, monkeypatch):
    monkeypatch.setattr(
        spreading, "MAX_TASKS", spark.sparkContext.defaultParallelism + 3
    )

    def check(job):
        result = job(spark, messy_folder)
        assert set(get_repartition_counts(result)) == {spreading.MAX_TASKS}
        assert_same_rows(
            collect_sorted_rows(result), run_sql_spec(messy_folder, job.__name__)
        )

    return check


def get_repartition_counts(result) -> list[int]:
    return list(
        map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(result)))
    )


def test_a_longer_revenue_history_is_deduplicated_in_more_tasks(model_of):
    def tasks_for(count):
        model = model_of(
            crm_customers=[customer("A")],
            erp_transactions=[posting("2024-01", "Fees", 1, "A") for _ in range(count)]
            * 2,
            epm_plan=[plan_line("2024-01", "Fees", 4, "A")] * 2,
        )
        months = monthly_revenue(model.ledger, posted_only=False)
        months = months.select("revenue", "forecast_revenue")
        assert collect_sorted_rows(months) == [(count, 4)]
        return sum(get_repartition_counts(months))

    assert 0 < tasks_for(10) < tasks_for(500)


def test_vintage_accuracy_is_spread_by_cell(spark, assert_spread_and_right):
    with session_conf(spark, LARGE_DATA_CONF):
        assert_spread_and_right(rolling_forecast.forecast_vintage_accuracy)


def test_the_margin_trend_is_spread(assert_spread_and_right):
    assert_spread_and_right(reports.customer_margin_trend)


def test_variance_drivers_are_spread(assert_spread_and_right):
    assert_spread_and_right(reports.variance_drivers)


def test_the_margin_trend_sorts_customers_in_shares_that_follow_the_input(
    spark, folder_of
):
    def tasks_for(count):
        postings = [posting("2024-01", "Fees", 1, "A") for _ in range(count)]
        folder = folder_of(crm_customers=[customer("A")], erp_transactions=postings)
        plan = get_executed_plan(reports.customer_margin_trend(spark, folder))
        shuffle = re.search(
            r"Exchange hashpartitioning\(customer_id#\d+, (\d+)\), (\w+)", plan
        )
        assert shuffle[2] == "REPARTITION_BY_NUM"
        return int(shuffle[1])

    assert tasks_for(10) < tasks_for(500)


def test_variance_drivers_take_smaller_shares_of_the_plan_and_sum_once(
    spark, folder_of
):
    lines = [plan_line("2024-01", "Fees", amount, "A") for amount in range(1, 1001)]
    folder = folder_of(
        crm_customers=[customer("A")],
        erp_transactions=[posting("2024-01", "Fees", 500, "A")],
        epm_plan=lines * 2,
    )
    drivers = reports.variance_drivers(spark, folder)
    plan = get_executed_plan(drivers)
    tasks = int(
        re.search(r"scenario_version#\d+, (\d+)\), REPARTITION_BY_NUM", plan)[1]
    )
    share = input_bytes(Extracts(spark, folder)["epm_plan"]) / tasks
    assert share <= spreading.INPUT_BYTES_PER_TASK / 3
    assert len(re.findall(r"Aggregate\(keys=\[customer_id.*functions=\[sum", plan)) == 1
    assert [(row.customer_id, row.shortfall) for row in drivers.collect()] == [
        ("A", 500_000)
    ]
