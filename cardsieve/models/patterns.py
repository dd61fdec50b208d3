"""K-means clustering of known fraudulent transactions."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.values import is_finite
from cardsieve.functions.verdicts import is_fraud
from cardsieve.models.training import fit_in_parallel
from cardsieve.operators.features import SEED, feature_vector
from cardsieve.schema import FEATURES
from cardsieve.sources.scratch import checkpoint_rows
from cardsieve.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class FraudClusters:
    """Clustering result: ``members`` (txn_id, pattern_no, distance) and ``centres`` (pattern_no, txns, centre)."""

    members: DataFrame
    centres: DataFrame


def cluster_frauds(
    txns: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> FraudClusters:
    """Cluster fraudulent transactions with finite features. Clusters are numbered in order of minimum ``txn_id``.

    A centroid initialised on an extreme outlier wastes a cluster, so the lowest-cost model of several restarts is used.
    """
    spark = txns.sparkSession
    frauds = checkpoint_rows(
        txns.where(is_fraud() & is_finite(*FEATURES)).select("txn_id", *FEATURES)
    )
    vectors = frauds.withColumn("features", feature_vector())

    def fit(seed: int) -> KMeansModel:
        # Spark ML's block solver fails if there are fewer distinct rows than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters,
            maxIter=300,
            solver="row",
            predictionCol="cluster",
        )
        return kmeans.fit(vectors)

    if frauds.isEmpty():
        assignments = frauds.withColumn("cluster", F.lit(0))
    else:
        models = fit_in_parallel(spark, fit, range(SEED, SEED + num_restarts))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)

    means = F.expr(f"array({', '.join(f'avg({name})' for name in FEATURES)})")
    clusters = (
        assignments.groupBy("cluster")
        .agg(F.min("txn_id").alias("first_id"), F.count("*"), means)
        .collect()
    )
    numbered_clusters = enumerate(sorted(clusters, key=lambda row: row.first_id), 1)
    centres = create_small_dataframe(
        spark,
        [
            (cluster, pattern_no, size, centre)
            for pattern_no, (cluster, _, size, centre) in numbered_clusters
        ],
        "cluster int, pattern_no int, txns bigint, centre array<double>",
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre[{i}], 2)" for i, name in enumerate(FEATURES)
    )
    # The centres table has one row per cluster, so it is safe to broadcast.
    joined_df = assignments.join(F.broadcast(centres), "cluster")
    members = joined_df.selectExpr(
        "txn_id", "pattern_no", f"sqrt({squared_distance_sql}) AS distance"
    )
    return FraudClusters(members, centres.drop("cluster"))
