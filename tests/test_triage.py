"""Tests that a warehouse built with row triage enabled still matches the SQL specs."""

from __future__ import annotations

import pytest

from tallyhouse import sql_specs
from tallyhouse.operators import source_controls, triage
from tallyhouse.plans.evidence_package import get_trust_status
from tallyhouse.plans.warehouse import FACTS, build_warehouse
from tests.builders import customer, plan_line, posting
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    run_sql_spec,
)


@pytest.fixture(scope="module", autouse=True)
def split_even_small_extracts():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(triage, "MIN_EXTRACT_BYTES", 0)
        yield


@pytest.fixture(scope="module")
def warehouse(spark, messy_folder, tmp_path_factory):
    return build_warehouse(
        spark, messy_folder, str(tmp_path_factory.mktemp("split")), strict=False
    )


def test_split_flags_only_duplicate_keys_and_rejected_rows(model_of):
    unique, duplicate, conflict_a = (
        posting("2024-01", "Fees", amount) for amount in (1, 2, 3)
    )
    conflict_b = posting(
        "2024-01", "Fees", 4, transaction_id=conflict_a["transaction_id"]
    )
    master = model_of(
        crm_customers=[customer("A")],
        erp_transactions=[
            unique,
            duplicate,
            duplicate,
            conflict_a,
            conflict_b,
            posting("2024-13", "Fees", 5),
        ],
        epm_plan=[
            plan_line("2024-01", "Fees", n, customer_id)
            for n, customer_id in enumerate(["A", "B", None])
        ],
    ).master
    postings_split, plan_split = (
        triage.Triage(master, name) for name in ("erp_transactions", "epm_plan")
    )
    assert collect_sorted_rows(postings_split.regular, "amount") == [(1,)]
    assert collect_sorted_rows(postings_split.doubtful, "amount") == [
        (2,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        postings_split.rejected, "amount", "reason", "copies"
    ) == [(5, "unknown_period", 1)]
    assert collect_sorted_rows(plan_split.regular, "customer_id") == [("A",)]
    assert (
        postings_split.count_distinct_loadable(),
        plan_split.count_distinct_loadable(),
    ) == (3, 3)


@pytest.mark.parametrize("name", [*FACTS, "controls_load", "reconciliation"])
def test_tables_built_from_split_extracts_match_sql_spec(warehouse, messy_folder, name):
    columns, expected = run_sql(messy_folder, sql_specs.build_query(name))
    assert_same_rows(collect_sorted_rows(getattr(warehouse, name), *columns), expected)


def test_trust_status_covers_all_rows_of_split_extracts(warehouse, messy_folder):
    trust = get_trust_status(warehouse)
    failed_controls_query = (
        "SELECT check_name FROM spec WHERE failure_count > 0 ORDER BY check_name"
    )
    expected = run_sql_spec(messy_folder, "model_validate", failed_controls_query)
    assert not trust["trusted"] and trust["failed_controls"] == [
        name for (name,) in expected
    ]


def test_controls_on_split_extracts_match_sql_spec(warehouse, messy_folder):
    assert all(not split.regular.isEmpty() for split in warehouse.triage.values())
    columns, expected = run_sql(messy_folder, sql_specs.build_query("model_validate"))
    assert_same_rows(collect_sorted_rows(warehouse.controls, *columns), expected)


def test_regular_rows_do_not_repeat_reference_joins(warehouse):
    for split in warehouse.triage.values():
        plan = get_executed_plan(split.regular)
        assert (plan.count("FileScan"), plan.count("Join ")) == (2, 1)


def test_reference_and_value_controls_do_not_rescan_extracts(warehouse, messy_folder):
    master = warehouse.master
    doubtful_rows = warehouse.doubtful_rows
    totals = warehouse.control_totals
    extract_files = {
        path for name in warehouse.triage for path in master.extracts[name].inputFiles()
    }
    for name, controls_df in {
        "controls_references": source_controls.reference_controls(
            master, doubtful_rows
        ),
        "controls_values": source_controls.value_controls(
            master, totals, doubtful_rows
        ),
    }.items():
        assert extract_files.isdisjoint(controls_df.inputFiles())
        columns, expected = run_sql(messy_folder, sql_specs.build_query(name))
        assert_same_rows(collect_sorted_rows(controls_df, *columns), expected)
