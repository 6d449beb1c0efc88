"""Check model fits against reference solutions and against baselines on held-out data."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.modelling import allocation, clusters, lapse_risk, revenue_forecast
from tallyhouse.modelling.cost_drivers import cost_driver_regression
from tallyhouse.modelling.history import monthly_revenue
from tallyhouse.modelling.like_for_like import (
    compute_like_for_like_margins,
    like_for_like_margin,
)
from tallyhouse.modelling.linear import LinearModel, logistic_loss
from tallyhouse.operators.customers import customer_activity
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import session_conf
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.extracts import WAREHOUSE_INPUTS, Extracts
from tests.builders import customer, kpi, posting
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    run_sql_spec,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample_data, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def large_model(spark, sample_data) -> FinanceModel:
    return FinanceModel(Extracts(spark, str(sample_data / "sf0.1")))


def copy_through_period(source: Path, target: Path, period: str) -> str:
    """Copy the input tables in reverse row order, dropping rows later than `period`."""
    for name in WAREHOUSE_INPUTS:
        table = pq.read_table(source / f"{name}.parquet")[::-1]
        if "period" in table.column_names:
            table = table.filter(pc.field("period") <= period)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def test_like_for_like_matches_dummy_variable_regression(spark, folder):
    cells = pd.DataFrame(
        run_sql_spec(
            folder,
            "ledger_lines",
            """SELECT period, customer_id, product_id, sum(sales)::DOUBLE, sum(sales + cost)::DOUBLE
               FROM spec WHERE customer_id || product_id IS NOT NULL
               GROUP BY ALL HAVING sum(sales) > 0""",
        ),
        columns=["period", "customer", "product", "revenue", "profit"],
    )
    dummies = pd.get_dummies(cells[["period", "customer", "product"]], dtype=float)
    sqrt_weights = np.sqrt(cells.revenue.to_numpy())
    solution = np.linalg.lstsq(
        dummies.mul(sqrt_weights, axis=0), cells.profit / sqrt_weights, rcond=1e-11
    )[0]
    effects = pd.Series(solution, dummies.columns)
    mix_dummies = dummies.filter(regex="^(customer|product)_")
    mean_mix_effect = np.average(
        mix_dummies @ effects[mix_dummies.columns], weights=cells.revenue
    )

    actual = collect_by_key(like_for_like_margin(spark, folder), "period")
    assert actual.keys() == set(cells.period)
    for period, period_cells in cells.groupby("period"):
        row = actual[period]
        assert row.cell_count == len(period_cells)
        assert row.reported_margin == pytest.approx(
            period_cells.profit.sum() / period_cells.revenue.sum()
        )
        assert row.like_for_like_margin == pytest.approx(
            effects[f"period_{period}"] + mean_mix_effect
        )


def test_allocation_matches_marginal_totals_with_three_scaling_factors(spark, folder):
    cells = pd.DataFrame(
        run_sql_spec(
            folder,
            "ledger_lines",
            """SELECT customer_id, product_id, coalesce(region, '-'), coalesce(segment, '-'),
                      sum(sales)::DOUBLE,
                      if(sum(forecast_sales) > 0, sum(forecast_sales), sum(sales))
               FROM spec WHERE year = 2025 AND customer_id || product_id IS NOT NULL
               GROUP BY ALL HAVING sum(sales) > 0""",
        ),
        columns=["customer", "product_id", "region", "segment", "base", "weight"],
    ).astype({"weight": float})
    actual = collect_by_key(
        allocation.scenario_target_allocation(spark, folder),
        "customer_id",
        "product_id",
    )
    assert len(actual) == len(cells)
    cells["given"] = [
        actual[key].allocated_revenue for key in zip(cells.customer, cells.product_id)
    ]
    cells["owed"] = 1.05 * cells.base.sum() * cells.weight / cells.weight.sum()
    for dimension in allocation.MARGINS:
        totals = cells.groupby(dimension)[["given", "owed"]].sum()
        np.testing.assert_allclose(totals.given, totals.owed, rtol=1e-8)
    dummies = pd.get_dummies(cells[allocation.MARGINS], dtype=float)
    log_scale = np.log(cells.given / cells.base)
    np.testing.assert_allclose(
        dummies @ np.linalg.lstsq(dummies, log_scale)[0], log_scale, atol=1e-9
    )


def test_allocation_recovers_known_factors_for_many_groups(spark):
    sales_df = spark.range(30_000).selectExpr(
        "string(id % 6) AS customer_id",
        "nullif(string(id % 2), '0') AS region",
        "string(id % 3) AS segment",
        "string(id DIV 6) AS product_id",
        "100 + id % 17 AS revenue",
        "revenue * (1 + id % 2) * (1 + id % 3) * (1 + id DIV 6 % 5) AS forecast_revenue",
    )
    actual = allocation.allocate_target(sales_df, 0.1).join(
        sales_df, ["customer_id", "product_id"]
    )
    actual = actual.toPandas()
    expected = (
        1.1
        * actual.revenue.sum()
        * actual.forecast_revenue
        / actual.forecast_revenue.sum()
    )
    np.testing.assert_allclose(actual.allocated_revenue, expected, rtol=1e-8)


def test_like_for_like_recovers_known_trend_across_5000_products(spark):
    cells_df = spark.range(30_000).selectExpr(
        "concat('2024-0', 1 + id % 3) AS period",
        "string(id % 7) AS customer_id",
        "string(id DIV 6) AS product_id",
        "100 * (1 + pmod(hash(id), 9)) AS revenue",
        "-revenue DIV 100 * (20 + 2 * (id % 3) + id % 7 + id DIV 6 % 31) AS cogs",
    )
    actual = collect_sorted_rows(
        compute_like_for_like_margins(cells_df, DEFAULTS.calendar),
        "period",
        "like_for_like_margin",
    )
    assert np.diff([margin for _, margin in actual]) == pytest.approx([-0.02, -0.02])


def test_logistic_fit_converges_with_one_coefficient_per_category(spark):
    training_df = spark.range(4000).selectExpr(
        "sin(id) AS x",
        "string(id % 100) AS segment",
        "nullif(string(id % 3), '0') AS region",
        "int(cos(3 * id) + x + id % 100 / 50 > 1) AS label",
        "1 AS weight",
    )
    model = LinearModel.fit(
        training_df, ["x"], ["segment", "region"], logistic_loss(), 1e-3, 1e-10
    )
    assert len(model.coefficients) == 2 + 100 + 2
    scored = training_df.withColumn("score", model.score()).toPandas()
    design_matrix = pd.get_dummies(
        scored[["x", "segment", "region"]], prefix_sep="=", dtype=float
    )
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-scored.score)) - scored.label) / len(scored)
    )
    np.testing.assert_allclose(
        gradient, -1e-3 * pd.Series(model.coefficients)[gradient.index], atol=1e-6
    )


def test_forecast_and_lapse_training_includes_earliest_month(model_of, store):
    periods = DEFAULTS.calendar.periods
    model = model_of(
        crm_customers=[customer("A"), customer("B", segment="Bygone")],
        erp_transactions=[
            *(posting(period, "Fees", 100, "A") for period in periods),
            posting(periods[0], "Fees", 100, "B"),
        ],
    )
    revenue_df = monthly_revenue(model.ledger, "segment", "region")
    activity_df = customer_activity(model.operational_kpis)
    for snapshot in (
        revenue_forecast.backtest(model.ledger, DEFAULTS.calendar, store),
        lapse_risk.score_lapse_risk(revenue_df, activity_df, DEFAULTS.calendar, store),
    ):
        assert (
            "segment=Bygone"
            in LinearModel.from_table(snapshot.read("model")).coefficients
        )


def test_cost_drivers_match_ordinary_least_squares(spark, folder):
    observations = defaultdict(list)
    for segment, *values in run_sql_spec(
        folder,
        "customer_profitability_monthly",
        """SELECT segment, 1, revenue, support_tickets, implementation_hours, -cogs FROM spec
           WHERE revenue > 0 AND support_tickets + implementation_hours IS NOT NULL""",
    ):
        observations[segment].append(values)
    actual = collect_by_key(cost_driver_regression(spark, folder), "segment")
    assert actual.keys() == observations.keys()
    for segment, values in observations.items():
        matrix = np.array(values, float)
        drivers = matrix[:, :4]
        cost = matrix[:, 4]
        scale = np.abs(matrix[:, :4]).max(axis=0)
        solution, _, rank, _ = np.linalg.lstsq(drivers / scale, cost)
        solution /= scale
        r_squared = 1 - np.var(cost - drivers @ solution) / (np.var(cost) or np.nan)
        expected = (*solution, r_squared) if rank == 4 else (np.nan,) * 5
        np.testing.assert_allclose(
            np.array(actual[segment][1:], float), (len(values), *expected)
        )


def test_collinear_drivers_return_null_coefficients(spark, folder_of):
    months = list(enumerate(DEFAULTS.calendar.periods[:8], start=1))
    folder = folder_of(
        crm_customers=[customer("A")],
        erp_transactions=[posting(period, "Fees", n * n, "A") for n, period in months],
        operational_kpis=[
            kpi(period, "A", support_tickets=n, implementation_hours=3 * n + 1)
            for n, period in months
        ],
    )
    assert collect_sorted_rows(cost_driver_regression(spark, folder)) == [
        ("Growth", 8, *[None] * 5)
    ]


def test_forecast_outperforms_baseline(large_model, store):
    snapshot = revenue_forecast.backtest(large_model.ledger, DEFAULTS.calendar, store)
    forecasts = snapshot.read("forecasts").toPandas()
    actual_revenue = forecasts.actual_revenue.astype(float)
    errors = snapshot.read("errors").first()
    assert (forecasts.predicted_revenue >= 0).all()
    assert errors.model_error == pytest.approx(
        (forecasts.predicted_revenue - actual_revenue).abs().sum()
    )
    assert (
        errors.model_error
        < 0.9 * (forecasts.baseline_revenue - actual_revenue).abs().sum()
    )
    assert "last_month" in LinearModel.from_table(snapshot.read("model")).coefficients


def test_backtest_reports_expected_customers_and_amounts(spark, folder):
    expected = run_sql_spec(
        folder,
        "ledger_lines",
        """SELECT customer_id, target, sum(if(period = target, sales, 0)),
                  sum(if(period = target, forecast_sales, 0)), sum(if(recent, sales, 0)) / 3
           FROM (SELECT *, period BETWEEN '2025-07' AND '2025-09' AS recent,
                        unnest(['2025-10', '2025-11', '2025-12']) AS target FROM spec)
           WHERE customer_id IS NOT NULL AND category = 'Revenue'
           GROUP BY ALL HAVING bool_or(recent AND posted)""",
    )
    actual = revenue_forecast.revenue_forecast_backtest(spark, folder).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row.predicted_revenue < np.inf for row in actual)


def test_lapse_risk_ranks_lapsed_customers_first(large_model, store):
    snapshot = lapse_risk.score_lapse_risk(
        monthly_revenue(large_model.ledger, "segment", "region"),
        customer_activity(large_model.operational_kpis),
        DEFAULTS.calendar,
        store,
    )
    scored = snapshot.read("risks").toPandas()
    risk = scored.risk.to_numpy()
    lapsed = scored.lapsed.to_numpy()
    pairwise_diffs = np.subtract.outer(risk[lapsed], risk[~lapsed])
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert roc_auc > 0.8
    assert snapshot.read("metrics").first().area_under_roc == pytest.approx(roc_auc)


def test_lapse_risk_reports_expected_customers_and_outcomes(spark, folder):
    expected = run_sql_spec(
        folder,
        "ledger_lines",
        """SELECT customer_id, sum(sales) FILTER (period BETWEEN '2025-04' AND '2025-06') AS recent,
                  max(period) < '2025-10'
           FROM spec WHERE customer_id IS NOT NULL AND category = 'Revenue' AND posted
           GROUP BY customer_id HAVING recent > 0""",
    )
    actual = lapse_risk.customer_lapse_risk(spark, folder).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(0 <= row.risk <= 1 for row in actual)


@pytest.mark.parametrize(
    "job, cutoff, columns",
    [
        (
            revenue_forecast.revenue_forecast_backtest,
            "2025-09",
            ("period", "predicted_revenue"),
        ),
        (lapse_risk.customer_lapse_risk, "2025-06", ("risk",)),
        (clusters.customer_clusters, "2025-12", ("cluster",)),
    ],
)
def test_results_are_independent_of_future_data_and_physical_layout(
    spark, sample_data, tmp_path, job, cutoff, columns
):
    source = sample_data / "sf0.01"
    expected = collect_sorted_rows(job(spark, str(source)), "customer_id", *columns)
    with session_conf(spark, LARGE_DATA_CONF):
        actual = collect_sorted_rows(
            job(spark, copy_through_period(source, tmp_path, cutoff)),
            "customer_id",
            *columns,
        )
    assert actual == expected


def test_clusters_have_low_inertia_and_persist_scaling_parameters(large_model, store):
    features_df = clusters.build_customer_features(
        large_model.ledger.customer_totals("year"),
        customer_activity(large_model.operational_kpis),
        2025,
    )
    snapshot = clusters.cluster_customers(features_df, store)
    members = snapshot.read("members").toPandas()
    points = members[list(clusters.FEATURES)]
    scaled = (points - points.mean()) / points.std(ddof=0)
    centroids = scaled.groupby(members.cluster).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == members.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(members)), members.cluster].sum()
        <= 0.6 * scaled.size
    )
    sizes = collect_sorted_rows(snapshot.read("clusters"), "cluster", "size")
    assert sizes == [
        (cluster_id, (members.cluster == cluster_id).sum()) for cluster_id in range(5)
    ]
    assert collect_by_key(snapshot.read("scaling"), "feature")[
        "margin"
    ].mean == pytest.approx(points.margin.mean())


@pytest.mark.parametrize("customers", [0, 1])
@pytest.mark.parametrize(
    "job",
    [
        like_for_like_margin,
        allocation.scenario_target_allocation,
        revenue_forecast.revenue_forecast_backtest,
        lapse_risk.customer_lapse_risk,
        clusters.customer_clusters,
    ],
)
def test_jobs_handle_insufficient_training_data(spark, folder_of, job, customers):
    postings = [
        posting(period, "Fees", 100, "A", "P1") for period in DEFAULTS.calendar.periods
    ]
    folder = folder_of(
        crm_customers=[customer("A")] * customers, erp_transactions=postings
    )
    assert bool(job(spark, folder).collect()) == bool(customers)
