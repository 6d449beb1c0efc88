from __future__ import annotations

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.plans import reports
from tallyhouse.plans.warehouse import (
    DIMENSIONS,
    FACTS,
    build_warehouse,
    open_warehouse,
)
from tallyhouse.sources import schemas
from tallyhouse.sources.deliveries import read_lines
from tallyhouse.sources.extracts import WAREHOUSE_INPUTS, ExtractError, Extracts
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture
def csv_folder(clean_folder, tmp_path) -> str:
    for name in WAREHOUSE_INPUTS:
        columns = schemas.EXTRACT_SCHEMAS.get(name, schemas.TABLE_SCHEMAS[name]).names
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(
                pq.read_table(f"{clean_folder}/{name}.parquet").to_pylist()
            )
    return str(tmp_path)


def test_csv_and_parquet_extracts_produce_same_report(spark, clean_folder, csv_folder):
    Extracts(spark, csv_folder).verify()
    report = reports.customer_profitability_monthly
    assert collect_sorted_rows(report(spark, csv_folder)) == collect_sorted_rows(
        report(spark, clean_folder)
    )


def test_csv_build_quarantines_invalid_amounts(
    spark, clean_warehouse, csv_folder, tmp_path
):
    # Synthetic lines with deliberately invalid amounts.
    amounts = ('"1,5"', "1e3", "1.005")
    invalid_lines = [
        f"T,2024-01-01,2024-01,Fees,Revenue,Sales,,,,{amount}" for amount in amounts
    ]
    with open(f"{csv_folder}/erp_transactions.csv", "a") as file:
        file.write("\n".join(invalid_lines))
    warehouse = build_warehouse(
        spark, csv_folder, str(tmp_path / "warehouse"), strict=False
    )

    assert collect_sorted_rows(warehouse.rejected_lines) == sorted(
        ("erp_transactions", line, "bad_value") for line in invalid_lines
    )
    failed_df = warehouse.controls.filter("result = 'FAIL'")
    assert collect_sorted_rows(failed_df, "check_name", "failure_count") == [
        ("actual_source_fact_row_count", 3)
    ]
    parquet_snapshot = open_warehouse(spark, clean_warehouse).snapshot
    for name in (
        *DIMENSIONS,
        *FACTS,
        "finance_monthly",
        "executive_kpis",
        "issue_register",
    ):
        assert_same_rows(
            warehouse.snapshot.read(name).collect(),
            parquet_snapshot.read(name).collect(),
        )
    with pytest.raises(SparkRuntimeException, match="erp_transactions: bad_value"):
        Extracts(spark, csv_folder)["erp_transactions"].count()


def test_read_lines_rejects_multiple_files(spark, csv_folder):
    with pytest.raises(ExtractError, match="several files"):
        read_lines(spark, csv_folder, "crm_customers", 1)


def test_invalid_input_fails_before_any_write(spark, tmp_path):
    pq.write_table(pa.table({"department": [1]}), tmp_path / "departments.parquet")
    (tmp_path / "epm_plan.csv").write_text("month,amount\n2024-01,5\n")
    with pytest.raises(ExtractError) as exc_info:
        build_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
    exc_info.match("crm_customers is missing")
    exc_info.match("departments lacks department string")
    exc_info.match("epm_plan has the header")
    assert not (tmp_path / "warehouse").exists()
