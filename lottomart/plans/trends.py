"""Sales trends: period totals, growth, shares, smoothing and trend lines.

All jobs read current sales (``plans.current``) and aggregate first; any
window or self-join then runs on the small aggregated table (periods x
series), never on the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.operators.growth import growth, month_index, quarter_index
from lottomart.operators.series import fill_months
from lottomart.plans.common import (GROSS, NET, RETURNS, TICKETS, col, money_total, net_sales,
                                    ratio, scratch_share, stores, with_grand_totals)
from lottomart.plans.current import current_sales
from lottomart.plans.sql_base import with_current

# Origin of the month axis of trend lines: the first month of the sales history.
TREND_ORIGIN_YEAR, TREND_ORIGIN_MONTH = 2016, 9


def period_totals(current: DataFrame, period: str, expr=None) -> DataFrame:
    """Net and gross sales, tickets, active retailers and scratch share per period."""
    df = current if expr is None else current.withColumn(period, expr)
    return (df.groupBy(period)
            .agg(F.sum(NET).alias("net_sales"), F.sum(GROSS).alias("gross_sales"),
                 F.sum(TICKETS).alias("tickets_sold"),
                 stores().alias("active_retailers"),
                 scratch_share().alias("scratch_share")))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_totals(current_sales(spark, data_dir), "month")


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_totals(current_sales(spark, data_dir), "quarter_start", F.trunc("month", "quarter"))


def sales_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_totals(current_sales(spark, data_dir), "fiscal_year")


def game_month_totals(current: DataFrame) -> DataFrame:
    return (current.groupBy("game_category", "month")
            .agg(F.sum(NET).alias("net_sales"), F.sum(GROSS).alias("gross_sales"),
                 F.sum(TICKETS).alias("tickets_sold"), stores().alias("retailers")))


def sales_by_game_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_month_totals(current_sales(spark, data_dir))


def month_over_month(current: DataFrame) -> DataFrame:
    monthly = current.groupBy("month").agg(net_sales())
    return growth(monthly, [], month_index("month"), "net_sales", 1, "previous_net_sales")


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month(current_sales(spark, data_dir))


def quarter_over_quarter(current: DataFrame) -> DataFrame:
    quarterly = (current.withColumn("quarter_start", F.trunc("month", "quarter"))
                 .groupBy("quarter_start").agg(net_sales()))
    return growth(quarterly, [], quarter_index("quarter_start"), "net_sales", 1, "previous_net_sales")


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_over_quarter(current_sales(spark, data_dir))


def year_over_year(current: DataFrame, by: list[str] = ["region"]) -> DataFrame:
    monthly = current.groupBy(*by, "month").agg(net_sales())
    return growth(monthly, by, month_index("month"), "net_sales", 12, "previous_year_net_sales")


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year(current_sales(spark, data_dir))


def yearly_growth(current: DataFrame, by: list[str]) -> DataFrame:
    yearly = current.groupBy(*by, "fiscal_year").agg(net_sales())
    return growth(yearly, by, F.col("fiscal_year"), "net_sales", 1, "previous_net_sales")


def growth_by_game_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_growth(current_sales(spark, data_dir), ["game_category", "region"])


def trend_lines(current: DataFrame, by: list[str]) -> DataFrame:
    """Least-squares line of monthly net sales per series.

    x is months since the start of the sales history, y the month's net
    sales (months with NULL totals skipped). Slope and intercept are NULL
    without two distinct x; r2 is NULL when x or y has no variance.
    """
    origin = TREND_ORIGIN_YEAR * 12 + TREND_ORIGIN_MONTH - 1
    monthly = (current.groupBy(*by, "month").agg(F.sum(NET).alias("y"))
               .where(F.col("y").isNotNull())
               .select(*by, (month_index("month") - origin).cast("double").alias("x"),
                       F.col("y").cast("double").alias("y")))
    stats = monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_months"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0),
                F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return stats.select(*by, "n_months", slope.alias("slope"),
                        (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))


def trend_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_lines(current_sales(spark, data_dir), ["region", "game_category"])


def popularity(current: DataFrame, item: str = "game_category", by: str = "fiscal_year") -> DataFrame:
    """Each item's share, dense rank and popularity index (100 = average item) per period."""
    agg = current.where(F.col(item).isNotNull()).groupBy(by, item).agg(net_sales())
    w = Window.partitionBy(by)
    total = F.sum("net_sales").over(w)
    mean = total / F.count(F.lit(1)).over(w)
    rank = F.dense_rank().over(w.orderBy(F.col("net_sales").desc_nulls_last()))
    return agg.select(by, item, "net_sales", ratio("net_sales", total).alias("share"),
                      rank.cast("int").alias("popularity_rank"),
                      (100 * ratio("net_sales", mean)).alias("popularity_index"))


def game_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity(current_sales(spark, data_dir))


def region_game_shares(current: DataFrame) -> DataFrame:
    agg = (current.where(F.col("game_category").isNotNull())
           .groupBy("region", "fiscal_year", "game_category").agg(net_sales()))
    total = F.sum("net_sales").over(Window.partitionBy("region", "fiscal_year"))
    return agg.withColumn("share", ratio("net_sales", total))


def region_game_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_game_shares(current_sales(spark, data_dir))


def seasonality(current: DataFrame) -> DataFrame:
    """Mean statewide monthly sales per calendar month, indexed to the overall mean."""
    monthly = current.groupBy("month").agg(F.sum(NET).cast("double").alias("y"))
    overall = monthly.agg(F.avg("y").alias("overall"))
    by_month = (monthly.groupBy(F.month("month").cast("int").alias("calendar_month"))
                .agg(F.count(F.lit(1)).alias("months"), F.avg("y").alias("mean_net_sales")))
    return (with_grand_totals(by_month, overall)
            .select("calendar_month", "months", "mean_net_sales",
                    (100 * ratio("mean_net_sales", "overall")).alias("seasonal_index")))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality(current_sales(spark, data_dir))


def moving_averages(current: DataFrame, by: list[str] = ["region"], spans=(3, 12)) -> DataFrame:
    """Gap-free monthly series per group with trailing moving averages."""
    monthly = current.groupBy(*by, "month").agg(net_sales())
    filled = fill_months(monthly, by, "month", "net_sales")
    w = Window.partitionBy(*by).orderBy(month_index("month"))
    out = filled.select(*by, "month", "net_sales")
    for n in spans:
        out = out.withColumn(f"ma{n}", F.avg(F.col("net_sales").cast("double")).over(w.rangeBetween(-(n - 1), 0)))
    return out


def moving_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_averages(current_sales(spark, data_dir))


def fiscal_month_of(month) -> F.Column:
    """1 for September through 12 for August."""
    return ((F.month(col(month)) + 3) % 12 + 1).cast("int")


def fiscal_ytd(current: DataFrame, by: list[str] = ["region"]) -> DataFrame:
    monthly = (current.withColumn("fiscal_month", fiscal_month_of("month"))
               .groupBy(*by, "fiscal_year", "fiscal_month").agg(net_sales()))
    w = (Window.partitionBy(*by, "fiscal_year").orderBy("fiscal_month")
         .rangeBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("ytd_net_sales", money_total(F.sum("net_sales").over(w)))


def fiscal_ytd_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal_ytd(current_sales(spark, data_dir))


def type_shares(current: DataFrame) -> DataFrame:
    agg = current.groupBy("month", "retailer_type").agg(net_sales(), stores().alias("stores"))
    total = F.sum("net_sales").over(Window.partitionBy("month"))
    return agg.withColumn("share", ratio("net_sales", total))


def chain_vs_independent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_shares(current_sales(spark, data_dir))


def returns_rates(current: DataFrame) -> DataFrame:
    return (current.groupBy("game_category", "fiscal_year")
            .agg(F.sum(GROSS).alias("gross_sales"), F.sum(F.abs(RETURNS)).alias("returns"),
                 F.count_if(F.col(NET) < 0).alias("negative_rows"))
            .select("game_category", "fiscal_year", "gross_sales", "returns",
                    ratio("returns", "gross_sales").alias("return_rate"), "negative_rows"))


def returns_rate_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_rates(current_sales(spark, data_dir))


def price_mix(current: DataFrame, game: str = "Scratch") -> DataFrame:
    agg = (current.where(F.col("game_category") == game)
           .groupBy("fiscal_year", "ticket_price")
           .agg(F.sum(TICKETS).alias("tickets_sold"), F.sum(GROSS).alias("gross_sales")))
    total = F.sum("gross_sales").over(Window.partitionBy("fiscal_year"))
    return agg.withColumn("gross_share", ratio("gross_sales", total))


def price_point_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_mix(current_sales(spark, data_dir))


def county_ranking(current: DataFrame) -> DataFrame:
    agg = (current.withColumn("county", F.lower(F.trim("retailer_location_county")))
           .groupBy("region", "county").agg(net_sales(), stores().alias("stores")))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("net_sales").desc_nulls_last()))
    return agg.withColumn("county_rank", rank.cast("int"))


def county_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_ranking(current_sales(spark, data_dir))


def game_reach(current: DataFrame) -> DataFrame:
    """Share of the month's selling stores that sold each game (distribution breadth)."""
    stores_ = current.where(F.col("retailer_license_number").isNotNull())
    active = stores_.groupBy("month").agg(F.count_distinct("retailer_license_number").alias("active_stores"))
    selling = (stores_.where(F.col("game_category").isNotNull()).groupBy("month", "game_category")
               .agg(F.count_distinct("retailer_license_number").alias("selling_stores")))
    return (selling.join(active, "month")
            .select("month", "game_category", "selling_stores", "active_stores",
                    ratio("selling_stores", "active_stores").alias("reach")))


def game_reach_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_reach(current_sales(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

def _period_sql(period_expr: str, name: str) -> str:
    return with_current(f"""
SELECT {period_expr} AS {name}, sum(net_ticket_sales_amount) AS net_sales,
       sum(gross_ticket_sales_amount) AS gross_sales, sum(number_of_ticket_sold) AS tickets_sold,
       count(DISTINCT retailer_license_number) AS active_retailers,
       COALESCE(sum(gross_ticket_sales_amount) FILTER (WHERE game_category = 'Scratch'), 0)::DOUBLE
         / NULLIF(sum(gross_ticket_sales_amount) FILTER (WHERE game_category IS NOT NULL), 0)::DOUBLE
         AS scratch_share
FROM current_sales GROUP BY 1""")


SALES_BY_MONTH_SQL = _period_sql("month", "month")
SALES_BY_QUARTER_SQL = _period_sql("CAST(date_trunc('quarter', month) AS DATE)", "quarter_start")
SALES_BY_FISCAL_YEAR_SQL = _period_sql("fiscal_year", "fiscal_year")

SALES_BY_GAME_MONTH_SQL = with_current("""
SELECT game_category, month, sum(net_ticket_sales_amount) AS net_sales,
       sum(gross_ticket_sales_amount) AS gross_sales, sum(number_of_ticket_sold) AS tickets_sold,
       count(DISTINCT retailer_license_number) AS retailers
FROM current_sales GROUP BY ALL""")


def _growth_sql(keys: list[str], period: str, prev_cond: str, prev_name: str, period_expr=None) -> str:
    k = "".join(f"{x}, " for x in keys)
    pe = period_expr or period
    join_keys = "".join(f"c.{x} IS NOT DISTINCT FROM p.{x} AND " for x in keys)
    sel = "".join(f"c.{x}, " for x in keys)
    return with_current(f""",
agg AS (SELECT {k}{pe} AS {period}, sum(net_ticket_sales_amount) AS net_sales FROM current_sales GROUP BY ALL)
SELECT {sel}c.{period}, c.net_sales, p.net_sales AS {prev_name},
       (c.net_sales - p.net_sales)::DOUBLE / NULLIF(abs(p.net_sales), 0)::DOUBLE AS growth
FROM agg c LEFT JOIN agg p ON {join_keys}{prev_cond}""")


MONTH_OVER_MONTH_GROWTH_SQL = _growth_sql([], "month", "p.month = c.month - INTERVAL 1 MONTH",
                                          "previous_net_sales")
QUARTER_OVER_QUARTER_GROWTH_SQL = _growth_sql(
    [], "quarter_start", "p.quarter_start = c.quarter_start - INTERVAL 3 MONTH", "previous_net_sales",
    "CAST(date_trunc('quarter', month) AS DATE)")
YOY_GROWTH_SQL = _growth_sql(["region"], "month", "p.month = c.month - INTERVAL 12 MONTH",
                             "previous_year_net_sales")
GROWTH_BY_GAME_REGION_SQL = _growth_sql(["game_category", "region"], "fiscal_year",
                                        "p.fiscal_year = c.fiscal_year - 1", "previous_net_sales")

TREND_STATISTICS_SQL = with_current(f""",
m AS (SELECT region, game_category,
             ((year(month) * 12 + month(month) - 1) - {TREND_ORIGIN_YEAR * 12 + TREND_ORIGIN_MONTH - 1})::DOUBLE AS x,
             sum(net_ticket_sales_amount)::DOUBLE AS y
      FROM current_sales GROUP BY ALL HAVING sum(net_ticket_sales_amount) IS NOT NULL)
SELECT region, game_category, count(*) AS n_months,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM m GROUP BY ALL""")

GAME_POPULARITY_SQL = with_current(""",
a AS (SELECT fiscal_year, game_category, sum(net_ticket_sales_amount) AS net_sales
      FROM current_sales WHERE game_category IS NOT NULL GROUP BY ALL)
SELECT fiscal_year, game_category, net_sales,
       net_sales::DOUBLE / NULLIF(sum(net_sales) OVER w, 0)::DOUBLE AS share,
       CAST(dense_rank() OVER (PARTITION BY fiscal_year ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS popularity_rank,
       100 * net_sales::DOUBLE / NULLIF(sum(net_sales) OVER w / count(*) OVER w, 0)::DOUBLE AS popularity_index
FROM a WINDOW w AS (PARTITION BY fiscal_year)""")

REGION_GAME_SHARE_BY_YEAR_SQL = with_current(""",
a AS (SELECT region, fiscal_year, game_category, sum(net_ticket_sales_amount) AS net_sales
      FROM current_sales WHERE game_category IS NOT NULL GROUP BY ALL)
SELECT *, net_sales::DOUBLE / NULLIF(sum(net_sales) OVER (PARTITION BY region, fiscal_year), 0)::DOUBLE AS share
FROM a""")

SEASONALITY_INDEX_SQL = with_current(""",
m AS (SELECT month, sum(net_ticket_sales_amount)::DOUBLE AS y FROM current_sales GROUP BY ALL)
SELECT CAST(month(month) AS INTEGER) AS calendar_month, count(*) AS months, avg(y) AS mean_net_sales,
       100 * avg(y) / NULLIF((SELECT avg(y) FROM m), 0) AS seasonal_index
FROM m GROUP BY 1""")

MOVING_AVERAGE_SALES_SQL = with_current(""",
a AS (SELECT region, month, sum(net_ticket_sales_amount) AS net_sales FROM current_sales GROUP BY ALL),
b AS (SELECT region, min(month) AS lo, max(month) AS hi FROM a GROUP BY ALL),
g AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
f AS (SELECT g.region, g.month, CASE WHEN a.month IS NULL THEN 0 ELSE a.net_sales END AS net_sales
      FROM g LEFT JOIN a USING (region, month))
SELECT region, month, net_sales,
       avg(net_sales::DOUBLE) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
       avg(net_sales::DOUBLE) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma12
FROM f""")

FISCAL_YTD_SALES_SQL = with_current(""",
a AS (SELECT region, fiscal_year, CAST((month(month) + 3) % 12 + 1 AS INTEGER) AS fiscal_month,
             sum(net_ticket_sales_amount) AS net_sales FROM current_sales GROUP BY ALL)
SELECT *, sum(net_sales) OVER (PARTITION BY region, fiscal_year ORDER BY fiscal_month) AS ytd_net_sales FROM a""")

CHAIN_VS_INDEPENDENT_SHARE_SQL = with_current(""",
a AS (SELECT month, retailer_type, sum(net_ticket_sales_amount) AS net_sales,
             count(DISTINCT retailer_license_number) AS stores FROM current_sales GROUP BY ALL)
SELECT *, net_sales::DOUBLE / NULLIF(sum(net_sales) OVER (PARTITION BY month), 0)::DOUBLE AS share FROM a""")

RETURNS_RATE_BY_GAME_SQL = with_current("""
SELECT game_category, fiscal_year, sum(gross_ticket_sales_amount) AS gross_sales,
       sum(abs(ticket_returns_amount)) AS returns,
       sum(abs(ticket_returns_amount))::DOUBLE / NULLIF(sum(gross_ticket_sales_amount), 0)::DOUBLE AS return_rate,
       count(*) FILTER (WHERE net_ticket_sales_amount < 0) AS negative_rows
FROM current_sales GROUP BY ALL""")

PRICE_POINT_MIX_SQL = with_current(""",
a AS (SELECT fiscal_year, ticket_price, sum(number_of_ticket_sold) AS tickets_sold,
             sum(gross_ticket_sales_amount) AS gross_sales
      FROM current_sales WHERE game_category = 'Scratch' GROUP BY ALL)
SELECT *, gross_sales::DOUBLE / NULLIF(sum(gross_sales) OVER (PARTITION BY fiscal_year), 0)::DOUBLE AS gross_share FROM a""")

COUNTY_SALES_RANKING_SQL = with_current(""",
a AS (SELECT region, lower(trim(retailer_location_county)) AS county, sum(net_ticket_sales_amount) AS net_sales,
             count(DISTINCT retailer_license_number) AS stores FROM current_sales GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY net_sales DESC NULLS LAST) AS INTEGER) AS county_rank FROM a""")

GAME_REACH_BY_MONTH_SQL = with_current(""",
s AS (SELECT * FROM current_sales WHERE retailer_license_number IS NOT NULL),
a AS (SELECT month, count(DISTINCT retailer_license_number) AS active_stores FROM s GROUP BY ALL),
g AS (SELECT month, game_category, count(DISTINCT retailer_license_number) AS selling_stores FROM s
      WHERE game_category IS NOT NULL GROUP BY ALL)
SELECT g.month, g.game_category, g.selling_stores, a.active_stores,
       g.selling_stores::DOUBLE / a.active_stores AS reach FROM g JOIN a USING (month)""")
