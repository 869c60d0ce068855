"""Next month's scratch sales per store and ticket price, to plan how ticket stock is spread."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.operators.growth import month_index
from lottomart.plans.common import GROSS, LICENCE, SCRATCH
from lottomart.plans.current import current_sales
from lottomart.sources.workspace import materialize

PRICE = "ticket_price"
# What a prediction is mixed from: the latest value, the mean of the last twelve and the mean of all earlier ones.
PAST = ["latest", "recent", "level"]
SHRINKAGE = 1e-3


def with_past(values: DataFrame) -> DataFrame:
    """Add each value's PAST figures, taken from earlier months of the same store and price."""
    series = Window.partitionBy(LICENCE, PRICE).orderBy("month")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    return values.withColumns({
        "latest": F.lag("y").over(series),
        "recent": F.avg("y").over(series.rowsBetween(-12, -1)),
        "level": F.greatest(F.avg("y").over(before), F.lit(1.0)),
    })


def monthly_products(points: DataFrame) -> DataFrame:
    """Per month, the sums that a least-squares fit of y on PAST needs.

    Values are taken relative to the store's level and weighted by it, so
    neither large stores nor the many small ones dominate.
    """
    columns = {"one": F.col("level"), **{p: F.col(p) for p in PAST}, "y": F.col("y")}
    names = list(columns)
    return points.groupBy(month_index("month").alias("i")).agg(*[
        F.sum(columns[a] * columns[b] / F.col("level")).alias(f"{a}_{b}")
        for k, a in enumerate(names) for b in names[k:]])


def fit_by_month(products: list, months: range) -> list[tuple]:
    """Weights of PAST and of the calendar month for each of ``months``, learned from the months before it.

    With little history the weights stay near the plain mean of earlier values.
    """
    n = len(PAST)
    gram, target = np.zeros((n + 12, n + 12)), np.zeros(n + 12)
    start = np.zeros(n + 12)
    start[PAST.index("level")] = 1
    rows, fits = {r["i"]: r for r in products}, []
    for i in range(min([*rows, months[0]]), months[-1] + 1):
        if i in months:
            pull = SHRINKAGE * (1 + gram[n:, n:].sum())
            weights = np.linalg.solve(gram + pull * np.eye(n + 12), target + pull * start)
            fits.append((i, *map(float, weights[:n]), float(weights[n + i % 12])))
        if i in rows:
            row, season = rows[i], n + i % 12
            for a, name in enumerate(PAST):
                for b in range(a, n):
                    gram[a, b] += row[f"{name}_{PAST[b]}"]
                    gram[b, a] = gram[a, b]
                gram[a, season] += row[f"one_{name}"]
                gram[season, a] = gram[a, season]
                target[a] += row[f"{name}_y"]
            gram[season, season] += row["one_one"]
            target[season] += row["one_y"]
    return fits


def scratch_demand(current: DataFrame, months: int = 12) -> DataFrame:
    """Predict each store's scratch sales per ticket price for the last ``months`` months and the next one.

    One linear model is learned across all stores, anew for every month from
    earlier months only. Its sums come from one aggregate with a row per
    month; only those rows reach the driver.
    """
    spark = current.sparkSession
    scratch = F.when(F.col("game_category") == SCRATCH, F.col(GROSS))
    sums = materialize(current.groupBy(LICENCE, PRICE, "month").agg(F.sum(scratch).alias("actual")))
    last = sums.agg(F.max("month").alias("m"), F.max(month_index("month")).alias("i")).first()
    values = (sums.where(F.col(LICENCE).isNotNull() & (F.col(PRICE) > 0) & F.col("month").isNotNull() & F.col("actual").isNotNull())
              .withColumn("y", F.col("actual").cast("double")))
    ahead = values.where(F.col("month") == F.lit(last["m"])).select(
        LICENCE, PRICE, F.add_months("month", 1).alias("month"),
        F.lit(None).cast(values.schema["actual"].dataType).alias("actual"), F.lit(None).cast("double").alias("y"))
    points = materialize(with_past(values.unionByName(ahead)).where(F.col("latest").isNotNull()))
    fits = []
    if last["i"] is not None:
        products = monthly_products(points.where(F.col("y").isNotNull())).collect()
        fits = fit_by_month(products, range(last["i"] - months + 1, last["i"] + 2))
    weights = spark.createDataFrame(fits, "i int, " + ", ".join(f"w_{p} double" for p in PAST) + ", season double")
    mixed = F.col("season") * F.col("level")
    for p in PAST:
        mixed = mixed + F.col(f"w_{p}") * F.col(p)
    return (points.withColumn("i", month_index("month")).join(F.broadcast(weights), "i")
            .select(LICENCE, PRICE, "month", "actual", F.greatest(mixed, F.lit(0.0)).alias("predicted")))


def forecast_scratch_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return scratch_demand(current_sales(spark, data_dir))
