"""K-means clustering of airports into peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import ConvergenceError
from skyledger.functions.expressions import named
from skyledger.functions.punctuality import LATE
from skyledger.plans.flights import load_flights
from skyledger.queries import query
from skyledger.sources.scratch import materialize

PEER_GROUPS = 5

# With fewer departures than this, an airport's rates are mostly noise.
MIN_DEPARTURES = 30

# Maximum number of k-means attempts, since a poor initialisation can leave a cluster empty.
_KMEANS_RESTARTS = 10
_MAX_ITERATIONS = 500

_CLUSTER_FEATURES = ("ln(departures)", "late_share", "cancelled_share")


def cluster_airports(
    flights: DataFrame, n_clusters: int = PEER_GROUPS, seed: int = 7
) -> DataFrame:
    """Cluster airports by k-means on standardised log departures, late rate and cancellation rate."""
    airports = materialize(
        flights.filter("origin_code IS NOT NULL")
        .groupBy(*named(airport_code="trim(origin_code)"))
        .agg(
            *named(
                departures="count(*)",
                late_share=f"count_if({LATE}) / count(*)",
                cancelled_share="count_if(is_cancelled) / count(*)",
            )
        )
        .filter(f"departures >= {MIN_DEPARTURES}")
        .sortWithinPartitions("airport_code")
    )
    [(distinct_points, *feature_stats)] = airports.selectExpr(
        f"count(DISTINCT {', '.join(_CLUSTER_FEATURES)})",
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in _CLUSTER_FEATURES
        ),
    ).collect()
    if distinct_points < 2:
        return airports.selectExpr("*", "0 AS cluster_id")

    standardised = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(
            _CLUSTER_FEATURES, feature_stats, strict=True
        )
    ]
    points = airports.withColumn("features", array_to_vector(F.array(*standardised)))
    # With zero tolerance, k-means iterates until no cluster assignment changes.
    k_means = KMeans(
        k=n_clusters, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
    )
    for attempt in range(_KMEANS_RESTARTS):
        model = k_means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        has_all_clusters = sum(map(bool, model.summary.clusterSizes)) == min(
            n_clusters, distinct_points
        )
        if has_all_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(points).drop("features")
    raise ConvergenceError(
        f"None of {_KMEANS_RESTARTS} starts of k-means settled on {n_clusters} groups"
    )


@query
def airport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five peer groups for like-for-like comparison."""
    return cluster_airports(load_flights(spark, data_dir, "is_cancelled", "arr_delay"))
