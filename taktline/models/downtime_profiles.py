"""K-means clustering of machines by their distribution of stop reasons."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, expr, from_json, lit, upper
from pyspark.sql.types import ArrayType

from taktline.algorithms.ordering import sort_into_chunks, with_preceding
from taktline.execution import block_pushdown, materialize, run_concurrently

# k-means can converge to a poor local optimum, so fit one model per seed and keep the best.
_SEEDS = (1, 2, 3, 4)


def _assign_clusters(shares: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each machine to a cluster, using a sparse feature vector with one dimension per reason."""
    reasons = sort_into_chunks(shares.select("reason").distinct(), "reason").withColumn(
        "whole", lit(True)
    )
    if not (n_reasons := reasons.count()):
        return shares.selectExpr("machine_key", "0 AS cluster_no")
    reason_indices = with_preceding(reasons, ["whole"], sums={"dimension": "1"}).select(
        "reason", "dimension"
    )
    entries = expr("sort_array(collect_list(struct(dimension, share))) AS entries")
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector_json = expr(
        f"to_json((0 AS type, {n_reasons} AS size, entries.dimension AS indices, entries.share AS values))"
    )
    features = from_json(
        concat(lit("["), vector_json, lit("]")), ArrayType(VectorUDT())
    )[0].alias("features")
    profiles = shares.join(reason_indices, "reason").groupBy("machine_key").agg(entries)
    features_df = materialize(profiles.select("machine_key", features))
    # The block solver fails when there are fewer distinct profiles than clusters.
    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no", solver="row")
        for seed in _SEEDS
    )
    models = run_concurrently(
        shares.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("machine_key", "cluster_no")


def cluster_machines(
    stops: DataFrame, n_clusters: int = 4, min_stops: int = 20
) -> DataFrame:
    """Cluster machines with k-means on their share of stops per reason.

    ``distance`` is the Euclidean distance from a machine's profile to its cluster centroid.
    """
    raw_counts = stops.groupBy("machine_key", upper("reason").alias("reason")).agg(
        count("*").alias("n")
    )
    counts = block_pushdown(raw_counts).filter("machine_key != '' AND reason != ''")
    machine_stats = counts.groupBy("machine_key").agg(
        F.sum("n").alias("n_stops"),
        expr("min(struct(-n, reason)).reason AS top_reason"),
    )
    shares = materialize(
        counts.join(
            machine_stats.filter(f"n_stops >= {min_stops}"), "machine_key"
        ).selectExpr("*", "n / n_stops AS share")
    )
    assignments = materialize(_assign_clusters(shares, n_clusters))
    clustered_shares = shares.join(assignments, "machine_key")
    centroids = block_pushdown(
        clustered_shares.groupBy("cluster_no", "reason")
        .agg(F.sum("share").alias("total"))
        .join(
            assignments.groupBy("cluster_no").agg(count("*").alias("n_machines")),
            "cluster_no",
        )
        .selectExpr("cluster_no", "reason", "total / n_machines AS centre")
    )
    squared_norms = centroids.groupBy("cluster_no").agg(
        expr("sum(centre * centre) AS centre_square")
    )
    # Start from the centroid's squared norm, then adjust for each non-zero dimension of the profile.
    squared_distance_sql = "max(centre_square) + sum(share * (share - 2 * centre))"
    return (
        clustered_shares.join(
            centroids.join(squared_norms, "cluster_no"), ["cluster_no", "reason"]
        )
        .groupBy("machine_key", "n_stops", "top_reason", "cluster_no")
        .agg(expr(f"sqrt(greatest({squared_distance_sql}, 0D)) AS distance"))
    )
