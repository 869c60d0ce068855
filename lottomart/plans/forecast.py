"""Monthly sales forecasts (linear trend plus calendar-month seasonality) and a backtest.

All series of a query are fitted in one plan: points, fits, seasonal terms
and forecasts are small per-series aggregates joined on the series keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.operators.series import linear_seasonal_forecast, month_calendar
from lottomart.plans.common import NET
from lottomart.plans.current import current_sales
from lottomart.plans.sql_base import with_current
from lottomart.sources.workspace import materialize


def forecast(current: DataFrame, by: list[str], horizon: int = 12) -> DataFrame:
    """Forecast monthly net sales of each series (``by``) for ``horizon`` months."""
    rows = current
    for key in by:
        rows = rows.where(F.col(key).isNotNull())
    # One row per series and month, read several times by the fit.
    monthly = materialize(rows.groupBy(*by, "month").agg(F.sum(NET).alias("net_sales")))
    return linear_seasonal_forecast(monthly, by, "net_sales", horizon)


def forecast_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(current_sales(spark, data_dir), [])


def forecast_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(current_sales(spark, data_dir), ["region"])


def forecast_sales_by_retailer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(current_sales(spark, data_dir), ["retailer_type"])


def forecast_sales_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(current_sales(spark, data_dir), ["game_category"])


def backtest(current: DataFrame, by: list[str] = ["region"], holdout: int = 12) -> DataFrame:
    """Forecast the last ``holdout`` months of the data span from the months before them.

    Series with no months before the held-out window are left out. ``actual``
    is the month's net sales (0 without rows).
    """
    sales = materialize(current.groupBy(*by, "month").agg(F.sum(NET).alias("net_sales")))
    bounds = sales.agg(F.max("month").alias("_hi"))
    bounds = bounds.withColumn("_lo", F.add_months("_hi", -(holdout - 1)))
    tagged = sales.join(F.broadcast(bounds), how="inner")
    monthly = tagged.where(F.col("month") < F.col("_lo")).select(*by, "month", "net_sales")
    series = monthly.select(*by).distinct()
    window = month_calendar(bounds, [], "_lo", "_hi", "month")
    targets = series.join(F.broadcast(window), how="inner")
    predicted = linear_seasonal_forecast(monthly, by, "net_sales", targets=targets)
    actual = (tagged.where(F.col("month") >= F.col("_lo"))
              .select(*by, "month", F.col("net_sales").cast("double").alias("_actual")))
    out = predicted.join(actual, by + ["month"], "left").withColumn(
        "actual", F.coalesce("_actual", F.lit(0.0)))
    err = F.when(F.col("actual") != 0, F.abs(F.col("actual") - F.col("forecast")) / F.abs("actual"))
    return out.select(*by, "month", "actual", "forecast", err.alias("abs_pct_error"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(current_sales(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

def _forecast_sql(keys: list[str], train_filter: str = "", targets: str | None = None) -> str:
    k = keys or ["series_key"]
    kexpr = ", ".join(keys) if keys else "0 AS series_key"
    knn = " AND ".join(f"{x} IS NOT NULL" for x in keys) or "true"
    kl = ", ".join(k)
    ahead = targets or f"""SELECT {kl}, f, CAST(l + INTERVAL (h) MONTH AS DATE) AS month
               FROM b, range(1, 13) r(h)"""
    sel = ", ".join(f"o.{x}" for x in keys)
    sel = sel + ", " if sel else ""
    return with_current(f""",
m AS (SELECT {kexpr}, month, sum(net_ticket_sales_amount) AS v FROM current_sales WHERE {knn} {train_filter} GROUP BY ALL),
b AS (SELECT {kl}, min(month) AS f, max(month) AS l FROM m GROUP BY ALL),
g AS (SELECT {kl}, f, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
p AS (SELECT g.*, COALESCE(m.v::DOUBLE, 0) AS y, date_diff('month', g.f, g.month)::DOUBLE AS t
      FROM g LEFT JOIN m USING ({kl}, month)),
fit AS (SELECT {kl}, count(*) AS n, COALESCE(regr_slope(y, t), 0) AS b, avg(y) - COALESCE(regr_slope(y, t), 0) * avg(t) AS a
        FROM p GROUP BY ALL),
s AS (SELECT p.{', p.'.join(k)}, month(p.month) AS cm, avg(p.y - (fit.a + fit.b * p.t)) AS s
      FROM p JOIN fit USING ({kl}) WHERE fit.n >= 24 GROUP BY ALL),
ahead AS ({ahead})
SELECT {sel}o.month, fit.a + fit.b * date_diff('month', o.f, o.month) + COALESCE(s.s, 0) AS forecast,
       fit.a + fit.b * date_diff('month', o.f, o.month) AS trend
FROM ahead o JOIN fit USING ({kl}) LEFT JOIN s ON {' AND '.join(f's.{x} = o.{x}' for x in k)} AND s.cm = month(o.month)""")


FORECAST_TOTAL_SALES_SQL = _forecast_sql([])
FORECAST_SALES_BY_REGION_SQL = _forecast_sql(["region"])
FORECAST_SALES_BY_RETAILER_TYPE_SQL = _forecast_sql(["retailer_type"])
FORECAST_SALES_BY_GAME_SQL = _forecast_sql(["game_category"])

FORECAST_BACKTEST_SQL = _forecast_sql(
    ["region"],
    "AND month < (SELECT max(month) - INTERVAL 11 MONTH FROM current_sales)",
    """SELECT b.region, b.f, CAST(unnest(generate_series((SELECT max(month) - INTERVAL 11 MONTH FROM current_sales),
                                                         (SELECT max(month) FROM current_sales), INTERVAL 1 MONTH)) AS DATE) AS month
       FROM b""").replace(
    "SELECT o.region, o.month, fit.a + fit.b * date_diff('month', o.f, o.month) + COALESCE(s.s, 0) AS forecast,\n"
    "       fit.a + fit.b * date_diff('month', o.f, o.month) AS trend",
    "SELECT o.region, o.month, COALESCE((SELECT sum(net_ticket_sales_amount) FROM current_sales c WHERE c.region = o.region AND c.month = o.month), 0)::DOUBLE AS actual,\n"
    "       fit.a + fit.b * date_diff('month', o.f, o.month) + COALESCE(s.s, 0) AS forecast")
FORECAST_BACKTEST_SQL = (
    "SELECT region, month, actual, forecast, abs(actual - forecast) / NULLIF(abs(actual), 0) AS abs_pct_error FROM ("
    + FORECAST_BACKTEST_SQL + ")")
