"""Cluster customers by size, margin and support load, as an alternative to rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import gross_margin
from tallyhouse.functions.periods import year_of
from tallyhouse.operators.customers import customer_activity
from tallyhouse.plans.model import FinanceModel
from tallyhouse.session import (
    literal_table,
    materialize,
    run_concurrently,
    scratch_path,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore

FEATURES = ("log_revenue", "margin", "log_ticket_rate")
NUM_CLUSTERS = 5
SEED = 1
# K-means converges when no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.02
ROWS_PER_PARTITION = 250_000


def build_customer_features(
    yearly_totals: DataFrame, activity: DataFrame, year: int
) -> DataFrame:
    """Compute :data:`FEATURES` for each customer with positive revenue in ``year``."""
    tickets = (
        activity.filter(year_of("period") == year)
        .groupBy("customer_id")
        .agg(F.sum("support_tickets").alias("tickets"))
    )
    return (
        yearly_totals.filter((F.col("year") == year) & (F.col("revenue") > 0))
        .withColumns(gross_margin())
        .join(tickets, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "ln(revenue) AS log_revenue",
            "greatest(-1, least(1, gross_margin_pct)) AS margin",
            "ln(1 + 1e6 * greatest(tickets, 0) / revenue) AS log_ticket_rate",
        )
    )


def cluster_customers(
    features: DataFrame, store: SnapshotStore, n_clusters: int = NUM_CLUSTERS
) -> Snapshot:
    """Run k-means on the standardised features and number the clusters by ascending revenue.

    Publishes the cluster assignments (``members``), the cluster means and sizes (``clusters``)
    and each feature's mean and standard deviation (``scaling``).
    """
    spark = store.spark
    features = materialize(features, "customer-features")
    n_rows, *feature_stats = features.selectExpr(
        "count(*)",
        *(
            f"struct(round(avg({name}), 9), round(stddev_pop({name}), 9))"
            for name in FEATURES
        ),
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    cluster = (
        _nearest_centroid_index(
            scaled_cols, _fit_centroids(features, scaled_cols, n_rows, n_clusters)
        )
        if n_rows
        else F.lit(0)
    )

    attempt = store.rebuild()
    members = attempt.write("members", features.withColumn("cluster", cluster))
    clusters = members.groupBy("cluster").agg(
        F.count("*").alias("size"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    scaling = literal_table(
        spark,
        (
            {"feature": name, "mean": mean, "deviation": stddev}
            for name, (mean, stddev) in zip(FEATURES, feature_stats)
        ),
        "feature string, mean double, deviation double",
    )
    run_concurrently(
        spark,
        lambda: attempt.write("clusters", clusters),
        lambda: attempt.write("scaling", scaling),
    )
    return attempt.publish()


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features and cluster of each customer with revenue in the calendar's last year."""
    model = FinanceModel(Extracts(spark, folder))
    year = model.settings.calendar.last_year
    totals = model.ledger.within(years=[year]).customer_totals("year")
    features = build_customer_features(
        totals, customer_activity(model.operational_kpis), year
    )
    store = SnapshotStore(spark, scratch_path(spark, "clusters"))
    return cluster_customers(features, store).read("members")


def _fit_centroids(
    features: DataFrame, scaled_cols: list[Column], n_rows: int, n_clusters: int
) -> list[list[float]]:
    # Initialisation samples each partition, so reproducibility requires deterministic partitioning.
    repartitioned = features.repartition(
        n_rows // ROWS_PER_PARTITION + 1, "customer_id"
    )
    points = repartitioned.sortWithinPartitions("customer_id").select(
        array_to_vector(F.array(*scaled_cols)).alias("features")
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    model = KMeans(
        k=n_clusters, seed=SEED, tol=CONVERGENCE_TOLERANCE, maxIter=100, solver="row"
    ).fit(points)
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())


def _nearest_centroid_index(
    scaled_cols: list[Column], centroids: list[list[float]]
) -> Column:
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled_cols, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
