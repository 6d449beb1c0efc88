"""Check that every job with a SQL spec returns the same columns and rows as that query."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import sql_specs
from tallyhouse.commentary import reports as commentary
from tallyhouse.modelling import run_rate
from tallyhouse.plans import (
    customer_updates,
    evidence_package,
    exports,
    ingest,
    insight_pack,
    late_postings,
    reports,
    rolling_forecast,
    warehouse,
)
from tallyhouse.session import session_conf
from tallyhouse.streaming import (
    commentary_screen,
    live_customers,
    live_pnl,
    opex_alerts,
)
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, run_sql

MODULES = (
    warehouse,
    evidence_package,
    exports,
    insight_pack,
    live_customers,
    live_pnl,
    opex_alerts,
    commentary_screen,
    customer_updates,
    ingest,
    late_postings,
    rolling_forecast,
    reports,
    commentary,
    run_rate,
)
JOBS = {
    name: job
    for module in MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and name in sql_specs.names()
}


@pytest.fixture(scope="module", params=["sample", "messy"])
def outcomes(request, spark, sample_data, messy_folder):
    """Run selected jobs concurrently; messy data uses large-data config and a non-UTC time zone."""
    folder, conf = str(sample_data / "sf0.001"), {}
    if request.param == "messy":
        folder, conf = messy_folder, {
            **LARGE_DATA_CONF,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    selected_tests = {item.name for item in request.session.items}

    def run_job(name):
        df = JOBS[name](spark, folder)
        return df.columns, df.collect()

    selected_jobs = [
        name
        for name in JOBS
        if f"test_matches_sql[{request.param}-{name}]" in selected_tests
    ]
    with session_conf(spark, conf), ThreadPoolExecutor(4) as pool:
        return folder, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(outcomes, name):
    folder, futures = outcomes
    actual_columns, actual_rows = futures[name].result()
    expected_columns, expected_rows = run_sql(folder, sql_specs.build_query(name))
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
