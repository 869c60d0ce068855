"""Monthly time-series operators: gap filling, linear trends and forecasts.

Every series is processed in parallel in one plan: a series is identified
by its key columns, calendars are generated per series with ``sequence``
and ``explode``, and fits are ordinary aggregates, so the work is spread
over series and months rather than funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def month_calendar(bounds: DataFrame, keys: list[str], lo: str, hi: str, out: str = "month") -> DataFrame:
    """One row per key and month from ``lo`` to ``hi`` (inclusive) of each key."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 MONTH"))).alias(out))


def fill_months(df: DataFrame, keys: list[str], month: str, value: str,
                fill: Column | None = None) -> DataFrame:
    """Complete each series from its first to last month.

    ``df`` has one row per keys and month. Missing months get ``fill``
    (0 by default) and ``has_rows`` = false; existing months keep their
    value, even when it is NULL.
    """
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    cal = month_calendar(bounds, keys, "_lo", "_hi", month)
    present = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col(month).alias("_p_month"),
                        F.col(value).alias("_p_value"), F.lit(True).alias("_present"))
    cond = F.col(month) == F.col("_p_month")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    joined = cal.join(present, cond, "left")
    has_rows = F.coalesce(F.col("_present"), F.lit(False))
    fill_value = F.lit(0) if fill is None else fill
    val = F.when(has_rows, F.col("_p_value")).otherwise(fill_value)
    return joined.select(*keys, month, val.cast(df.schema[value].dataType).alias(value),
                         has_rows.alias("has_rows"))


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Give a keyless series a constant key so joins between series tables have one."""
    if keys:
        return df, keys
    return df.withColumn("_series", F.lit(0)), ["_series"]


def linear_seasonal_forecast(monthly: DataFrame, keys: list[str], value: str, horizon: int = 12,
                             min_seasonal_points: int = 24, until=None, targets: DataFrame | None = None
                             ) -> DataFrame:
    """Linear trend plus monthly seasonality, fitted per series and forecast ahead.

    ``monthly`` holds one row per series and month with rows. Each series is
    completed from its first to its last month with 0 for missing or NULL
    sales, t counts months from its first month, and y = a + b*t is fitted by
    least squares (b = 0 when there is a single point). With at least
    ``min_seasonal_points`` points, s(m) is the mean residual of calendar
    month m, else 0. By default the ``horizon`` months after each series'
    last month are forecast; ``targets`` (keys and month) names other months
    to forecast instead. Returns keys, month, forecast and trend.
    """
    monthly, k = _keyed(monthly, keys)
    filled = fill_months(monthly, k, "month", value)
    filled = filled.withColumn("y", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    bounds = filled.groupBy(*k).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    pts = filled.join(bounds, k).withColumn("t", F.months_between("month", "_first").cast("double"))
    fit = pts.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"), F.var_pop("t").alias("_vt"),
                              F.covar_pop("t", "y").alias("_cty"), F.avg("t").alias("_mt"),
                              F.avg("y").alias("_my"))
    slope = F.when(F.col("_vt") > 0, F.col("_cty") / F.col("_vt")).otherwise(F.lit(0.0))
    fit = fit.select(*k, "_n", slope.alias("_b"), (F.col("_my") - slope * F.col("_mt")).alias("_a"))
    seasonal = (pts.join(fit, k).where(F.col("_n") >= min_seasonal_points)
                .groupBy(*k, F.month("month").alias("_m"))
                .agg(F.avg(F.col("y") - (F.col("_a") + F.col("_b") * F.col("t"))).alias("_s")))
    if targets is None:
        ahead = bounds.select(*k, "_first", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
        ahead = ahead.join(bounds.select(*k, "_last"), k).withColumn(
            "month", F.add_months("_last", F.col("_h"))).select(*k, "_first", "month")
    else:
        tk, _ = _keyed(targets, keys)
        ahead = tk.join(bounds.select(*k, "_first"), k)
    ahead = (ahead.withColumn("t", F.months_between("month", "_first").cast("double"))
             .withColumn("_m", F.month("month")))
    out = ahead.join(fit, k).join(seasonal, k + ["_m"], "left")
    trend = F.col("_a") + F.col("_b") * F.col("t")
    return out.select(*keys, "month", (trend + F.coalesce("_s", F.lit(0.0))).alias("forecast"),
                      trend.alias("trend"))
