"""K-means clustering of price series by their rating history against the price ceiling.

A single k-means run often converges to a poor local optimum, so several restarts run together.
Each iteration, including initialization, is one aggregation over all points for all runs, and
collects only per-centroid results to the driver.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.status import ALERT, INTERVENE, UNKNOWN
from pricemart.operators.current import SERIES_KEY, filter_to_provinces, series_window
from pricemart.workspace import materialize

SHARE_COLUMNS = ["alert_share", "intervene_share", "switch_share"]
MIN_RATED_DAYS = 7

RESTARTS = 10

# Maps each run ID to its centroid matrix, with one row per cluster.
Runs = dict[int, np.ndarray]


def compute_rating_features(current: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute the alert, intervention and rating change rates of each province series."""
    status_id = F.col("status_id")
    events = [
        status_id == ALERT,
        status_id == INTERVENE,
        status_id != F.col("previous"),
    ]
    return (
        filter_to_provinces(current, provinces)
        .filter(status_id != UNKNOWN)
        .withColumn("previous", F.lag(status_id).over(series_window()))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("days"),
            *[
                F.avg(event.cast("int")).alias(name)
                for name, event in zip(SHARE_COLUMNS, events)
            ],
        )
        .filter(F.col("days") >= MIN_RATED_DAYS)
        .drop("days")
    )


def cluster_price_series(
    current: DataFrame, provinces: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Return the output of :func:`compute_rating_features` with a 1-based ``cluster_no``."""
    features_df = materialize(
        compute_rating_features(current, provinces), "rating-records"
    )
    return with_clusters(features_df, SHARE_COLUMNS, k, seed)


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add ``cluster_no``, using ``k`` clusters unless there are fewer distinct points."""
    points = materialize(
        df.groupBy(*features).agg(F.count("*").alias("_weight")), "points"
    )
    if points.isEmpty():
        return df.withColumn("cluster_no", F.lit(1))
    centroids = _fit_best_centroids(
        points, features, _init_centroids(points, features, k, seed)
    )
    sorted_centroids = centroids[np.argsort(centroids.sum(axis=1))]
    assigned = _with_nearest_centroid(df, features, {0: sorted_centroids})
    return assigned.select(*df.columns, (F.col("_cluster") + 1).alias("cluster_no"))


def _init_centroids(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> Runs:
    """Initialize the centroids of every run with k-means++.

    Points are sampled in proportion to weight times squared distance to the nearest centroid.
    Sampling takes the minimum of exponentially distributed keys, which allows partial aggregation.
    """
    runs = {run: np.empty((0, len(features))) for run in range(RESTARTS)}
    candidates = points.withColumn("_run", F.explode(F.lit(list(runs)))).withColumn(
        "_distance", F.lit(1)
    )
    for cluster in range(k):
        point_hash = F.xxhash64(F.lit(seed), F.lit(cluster), "_run", *features)
        uniform = (F.pmod(point_hash, F.lit(2**53)) + 1) / 2**53
        sampling_key = -F.ln(uniform) / (F.col("_weight") * F.col("_distance"))
        sample = F.min_by(F.array(*features), sampling_key)
        for run, point in (
            candidates.filter("_distance > 0").groupBy("_run").agg(sample).collect()
        ):
            runs[run] = np.vstack([runs[run], point])
        candidates = _with_nearest_centroid(points, features, runs)
    return runs


def _fit_best_centroids(
    points: DataFrame, features: Sequence[str], runs: Runs
) -> np.ndarray:
    """Iterate Lloyd's algorithm until every run converges and return the best run's centroids.

    Runs are ranked by most non-empty clusters, then by lowest cost.
    """
    weight = F.col("_weight")
    agg_exprs = [
        F.array(
            *[F.sum(weight * F.col(name)) / F.sum(weight) for name in features]
        ).alias("mean"),
        F.sum(weight * F.col("_distance")).alias("cost"),
        F.bit_xor(F.xxhash64(*features)).alias("members"),
    ]
    seen, converged = set(), []
    while runs:
        assigned = _with_nearest_centroid(points, features, runs)
        clusters_by_run = defaultdict(list)
        for cluster in assigned.groupBy("_run", "_cluster").agg(*agg_exprs).collect():
            clusters_by_run[cluster["_run"]].append(cluster)
        for run, clusters in sorted(clusters_by_run.items()):
            fingerprint = run, frozenset(cluster.members for cluster in clusters)
            if fingerprint in seen:
                cost = sum(cluster.cost for cluster in clusters)
                converged.append((-len(clusters), cost, run, runs.pop(run)))
            else:
                seen.add(fingerprint)
                for cluster in clusters:
                    runs[run][cluster["_cluster"]] = cluster.mean
    return min(converged)[-1]


def _with_nearest_centroid(
    df: DataFrame, features: Sequence[str], runs: Runs
) -> DataFrame:
    """Replicate each row per ``_run`` and add its nearest ``_cluster`` and squared ``_distance``."""
    runs_json = json.dumps(
        [
            {"_run": run, "_centres": centroids.tolist()}
            for run, centroids in runs.items()
        ]
    )
    # Pass the centroids as one literal to avoid Spark generating new code on every iteration.
    runs_literal = F.from_json(
        F.lit(runs_json), "array<struct<_run int, _centres array<array<double>>>>"
    )
    distances = ", ".join(
        " + ".join(
            f"pow({name} - _centres[{cluster}][{axis}], 2)"
            for axis, name in enumerate(features)
        )
        for cluster in range(min(map(len, runs.values())))
    )
    return df.select("*", F.inline(runs_literal)).selectExpr(
        "*",
        f"array_min(array({distances})) AS _distance",
        f"int(array_position(array({distances}), _distance)) - 1 AS _cluster",
    )
