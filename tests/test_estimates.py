"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.operators import estimates
from tallyhouse.plans import reports
from tallyhouse.settings import DEFAULTS, shift_period
from tests.builders import posting
from tests.helpers import collect_by_key, collect_sorted_rows, run_sql_spec


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample_data, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(sample_data / "sf0.1")


def test_approx_active_customers_within_tolerance(spark, folder):
    exact_customers = {
        (period, product): set(customers)
        for period, product, customers in run_sql_spec(
            folder,
            "months",
            """SELECT period, product_id, list(DISTINCT customer_id)
               FROM erp_transactions JOIN spec USING (period)
               WHERE account_category = 'Revenue' AND customer_id || product_id IS NOT NULL
               GROUP BY ALL""",
        )
    }
    actual = collect_by_key(
        reports.approx_active_customers(spark, folder), "period", "product_id"
    )
    assert actual.keys() == exact_customers.keys()
    for (period, product), row in actual.items():
        monthly_customers = [
            exact_customers.get((shift_period(period, -lag), product), set())
            for lag in range(12)
        ]
        expected = (len(monthly_customers[0]), len(set().union(*monthly_customers)))
        assert row[2:] == pytest.approx(expected, rel=0.05)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    postings_df = spark.range(500_000).selectExpr(
        "'2024-01' period",
        "'Revenue' account_category",
        "string(id) customer_id",
        "'P' product_id",
    )
    sketches_df = estimates.build_customer_sketches(postings_df, DEFAULTS.calendar)
    assert len(sketches_df.first().sketch) < 17_000
    assert estimates.estimate_active_customers(sketches_df).first()[2] == pytest.approx(
        500_000, rel=0.05
    )


def test_approx_posting_quantiles_within_rank_tolerance(spark, folder):
    groups = run_sql_spec(
        folder,
        "months",
        """SELECT period, account, list_sort(list(abs(amount)))
           FROM (SELECT DISTINCT * FROM erp_transactions) JOIN spec USING (period)
           WHERE amount IS NOT NULL GROUP BY period, account""",
    )
    actual = collect_by_key(
        reports.approx_posting_quantiles(spark, folder), "period", "account"
    )
    assert len(actual) == len(groups)
    for period, account, sizes in groups:
        row = actual[period, account]
        rank_tolerance = 0.005 * len(sizes) + 1
        assert (row.posting_count, row.max_size) == (len(sizes), sizes[-1])
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sizes, row[name]) + 1
            max_rank = bisect_right(sizes, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sizes)
                <= max_rank + rank_tolerance
            )


def test_quantiles_preserve_precision_for_max_amount(spark, folder_of):
    folder = folder_of(
        erp_transactions=[posting("2024-01", "Fees", "-9999999999999999.99")]
    )
    (row,) = collect_sorted_rows(reports.approx_posting_quantiles(spark, folder))
    assert {str(size) for size in row[3:]} == {"9999999999999999.99"}
