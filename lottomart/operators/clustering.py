"""k-means clustering of feature rows with Spark ML.

Features are standardised with DataFrame aggregates, clustered with
``pyspark.ml.clustering.KMeans`` (k-means|| initialisation) from several
seeds, and the best fit is polished with Lloyd steps until every point is
nearest to the mean of its own cluster. Only the k centroids ever reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottomart.sources.workspace import materialize


def standardize(df: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Each feature to mean 0 and population standard deviation 1 (0 when it is constant)."""
    stats = df.agg(*[F.avg(f).alias(f"_m_{f}") for f in features],
                   *[F.stddev_pop(f).alias(f"_s_{f}") for f in features])
    joined = df.join(F.broadcast(stats), how="inner")
    z = [F.when(F.col(f"_s_{f}") > 0, (F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}"))
         .otherwise(F.lit(0.0)).alias(f) for f in features]
    return joined.select(key, *z)


def _sq_distance(features: list[str], center: list[float]) -> Column:
    total = F.lit(0.0)
    for f, c in zip(features, center):
        total = total + (F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
    return total


def _nearest(features: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest center (lowest index on ties)."""
    dists = [_sq_distance(features, c) for c in centers]
    best = F.struct(dists[0].alias("d"), F.lit(0).alias("i"))
    for i, d in enumerate(dists[1:], start=1):
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = F.when(cand["d"] < best["d"], cand).otherwise(best)
    return best["i"]


def _centroids(df: DataFrame, features: list[str], label: str) -> list[list[float]]:
    rows = df.groupBy(label).agg(*[F.avg(f).alias(f) for f in features]).orderBy(label).collect()
    return [[r[f] for f in features] for r in rows]


def kmeans_assign(z: DataFrame, key: str, features: list[str], k: int = 4, seeds=(42, 7, 2024),
                  max_iter: int = 100) -> DataFrame:
    """Cluster label (0-based) and distance to the cluster mean for every row of ``z``."""
    distinct = z.select(*features).distinct().limit(k).count()
    k = max(1, min(k, distinct))
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(z)
    best_model, best_cost = None, math.inf
    if k > 1:
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_v",
                           predictionCol="_c").fit(vec)
            cost = model.summary.trainingCost
            if cost < best_cost:
                best_model, best_cost = model, cost
        labelled = best_model.transform(vec).drop("_v")
    else:
        labelled = z.withColumn("_c", F.lit(0))
    labelled = materialize(labelled)
    changed = True
    while changed:  # every step lowers the total distance, so this ends
        centers = _centroids(labelled, features, "_c")
        relabelled = labelled.withColumn("_n", _nearest(features, centers))
        relabelled = materialize(relabelled)
        changed = relabelled.where(F.col("_n") != F.col("_c")).limit(1).count()
        labelled = relabelled.drop("_c").withColumnRenamed("_n", "_c")
    centers = _centroids(labelled, features, "_c")
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centers):
        dist = F.when(F.col("_c") == i, F.sqrt(_sq_distance(features, c))).otherwise(dist)
    return labelled.select(key, F.col("_c").alias("cluster"), dist.alias("distance"))
