"""Store segmentation: volume tiers, preferred game, game mix, features and clusters.

Everything is aggregated to one row per store before any global step, so
global statistics (quartile cuts, feature means) are computed over the
store dimension, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.operators.clustering import kmeans_assign, standardize
from lottomart.operators.ranking import exact_percentiles
from lottomart.plans.common import (GROSS, LICENCE, NET, RETURNS, money_total, net_sales, ratio,
                                    scratch_share, with_grand_totals)
from lottomart.plans.current import current_sales
from lottomart.plans.sql_base import with_current
from lottomart.sources.workspace import materialize

# Game categories with a share column in the store features, in column order.
FEATURE_GAMES = ("Scratch", "Grand Jackpot", "Mega Stars", "Lucky Lotto", "Two Step", "Quick Cash",
                 "Pick 3", "Daily 4")

CLUSTER_FEATURES = ["total_net_sales", "mean_monthly_net", "cv_monthly_net", "active_months",
                    "return_rate", "share_scratch"]


def _share_col(game: str) -> str:
    return "share_" + game.lower().replace(" ", "_")


def licensed(current: DataFrame) -> DataFrame:
    return current.where(F.col(LICENCE).isNotNull())


def volume_tiers(current: DataFrame, probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Tier 1-4 by the quartile cuts of store totals (a value on a cut takes the lower tier).

    Cuts are exact percentiles with linear interpolation between closest
    ranks, found with the distributed ``operators.ranking.exact_percentiles``.
    """
    totals = materialize(licensed(current).groupBy(LICENCE).agg(net_sales()).where(F.col("net_sales").isNotNull()))
    cuts = exact_percentiles(totals, [], "net_sales", list(probs)).select(F.col("percentiles").alias("_cuts"))
    x = F.col("net_sales").cast("double")
    tier = F.lit(len(probs) + 1)
    for i in reversed(range(len(probs))):
        tier = F.when(x <= F.col("_cuts")[i], F.lit(i + 1)).otherwise(tier)
    return with_grand_totals(totals, cuts).select(LICENCE, "net_sales", tier.cast("int").alias("tier"))


def segment_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_tiers(current_sales(spark, data_dir))


def preferred_item(current: DataFrame, item: str = "game_category") -> DataFrame:
    """Each store's best-selling category (ties to the smaller name) and its share of sales."""
    agg = (licensed(current).where(F.col(item).isNotNull()).groupBy(LICENCE, item)
           .agg(F.sum(NET).alias("s")))
    order = F.struct(F.col("s").isNull(), -F.col("s"), F.col(item))
    best = F.min_by(F.struct(F.col(item).alias("g"), F.col("s").alias("s")), order)
    per = agg.groupBy(LICENCE).agg(best.alias("b"), F.sum("s").alias("total"))
    return per.select(LICENCE, F.col("b.g").alias("preferred_game"),
                      ratio("b.s", "total").alias("preferred_share"))


def segment_by_preferred_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return preferred_item(current_sales(spark, data_dir))


def game_mix(current: DataFrame, low: float = 0.4, high: float = 0.6) -> DataFrame:
    """Scratch share of each store's gross and its scratch-led / balanced / draw-led label."""
    agg = (licensed(current).where(F.col("game_category").isNotNull()).groupBy(LICENCE)
           .agg(scratch_share().alias("scratch_share")))
    s = F.col("scratch_share")
    seg = (F.when(s.isNull(), F.lit(None).cast("string")).when(s >= high, "scratch-led")
           .when(s <= low, "draw-led").otherwise("balanced"))
    return agg.withColumn("segment", seg)


def segment_by_game_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_mix(current_sales(spark, data_dir))


def store_features(current: DataFrame, games=FEATURE_GAMES) -> DataFrame:
    """One sales-pattern row per store: totals, monthly level and spread, returns, game shares."""
    game = F.col("game_category")
    monthly = licensed(current).groupBy(LICENCE, "month").agg(
        F.sum(NET).alias("m"), F.sum(GROSS).alias("g_all"),
        F.sum(F.when(game.isNotNull(), F.col(GROSS))).alias("g_known"),
        F.sum(F.abs(RETURNS)).alias("r"),
        *[F.sum(F.when(game == g, F.col(GROSS))).alias(f"g_{i}") for i, g in enumerate(games)])
    m = F.col("m").cast("double")
    per = monthly.groupBy(LICENCE).agg(
        money_total(F.sum("m")).alias("total_net_sales"), F.avg(m).alias("mean_monthly_net"),
        F.stddev_pop(m).alias("_sd"), F.count(F.lit(1)).alias("active_months"),
        F.sum("r").alias("_r"), F.sum("g_all").alias("_g"), F.sum("g_known").alias("_gk"),
        *[F.sum(f"g_{i}").alias(f"_g_{i}") for i in range(len(games))])
    return per.select(
        LICENCE, "total_net_sales", "mean_monthly_net",
        ratio("_sd", "mean_monthly_net").alias("cv_monthly_net"), "active_months",
        ratio("_r", "_g").alias("return_rate"),
        *[ratio(F.coalesce(F.col(f"_g_{i}"), F.lit(0)), "_gk").alias(_share_col(g))
          for i, g in enumerate(games)])


def retailer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_features(current_sales(spark, data_dir))


def cluster_stores(features: DataFrame, k: int = 4, columns=CLUSTER_FEATURES) -> DataFrame:
    """k-means on standardised features; clusters numbered 1..k by mean total sales."""
    # One row per store; checkpointed because the statistics and every k-means start re-read it.
    rows = materialize(features.select(LICENCE, *[F.col(c).cast("double").alias(c) for c in columns]).dropna())
    z = materialize(standardize(rows, LICENCE, list(columns)))
    labels = kmeans_assign(z, LICENCE, list(columns), k=k)
    order = (labels.join(rows.select(LICENCE, "total_net_sales"), LICENCE)
             .groupBy("cluster").agg(F.avg("total_net_sales").alias("_mean")))
    numbering = order.select("cluster", F.row_number().over(Window.orderBy("_mean", "cluster")).alias("_n"))
    return (labels.join(F.broadcast(numbering), "cluster")
            .select(LICENCE, F.col("_n").cast("int").alias("cluster"), "distance"))


def cluster_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_stores(store_features(current_sales(spark, data_dir)))


def scorecard(current: DataFrame) -> DataFrame:
    """One row per store combining tier, preferred game, mix segment, status and latest growth.

    Every part needs only sums per store, month and game, so these are
    computed once and stand in for the current sales.
    """
    from lottomart.plans.lifecycle import selling_life, store_yearly_growth
    current = materialize(current.groupBy(LICENCE, "fiscal_year", "month", "game_category")
                          .agg(F.sum(NET).alias(NET), F.sum(GROSS).alias(GROSS)))
    stores = licensed(current).select(LICENCE).distinct()
    latest = (store_yearly_growth(current).groupBy(LICENCE)
              .agg(F.max_by("growth", "fiscal_year").alias("latest_growth")))
    return (stores
            .join(volume_tiers(current).select(LICENCE, "tier"), LICENCE, "left")
            .join(preferred_item(current), LICENCE, "left")
            .join(game_mix(current).select(LICENCE, "segment"), LICENCE, "left")
            .join(selling_life(current).select(LICENCE, "status"), LICENCE, "left")
            .join(latest, LICENCE, "left")
            .select(LICENCE, "tier", "preferred_game", "preferred_share", "segment", "status",
                    "latest_growth"))


def retailer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard(current_sales(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

_VOLUME_CTE = """,
t AS (SELECT retailer_license_number, sum(net_ticket_sales_amount) AS net_sales FROM current_sales
      WHERE retailer_license_number IS NOT NULL GROUP BY ALL HAVING sum(net_ticket_sales_amount) IS NOT NULL),
c AS (SELECT quantile_cont(net_sales::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM t),
volume AS (SELECT retailer_license_number, net_sales,
       CAST(CASE WHEN net_sales::DOUBLE <= q[1] THEN 1 WHEN net_sales::DOUBLE <= q[2] THEN 2
                 WHEN net_sales::DOUBLE <= q[3] THEN 3 ELSE 4 END AS INTEGER) AS tier FROM t, c)"""

SEGMENT_BY_VOLUME_SQL = with_current(_VOLUME_CTE + "\nSELECT * FROM volume")

_PREFERRED_CTE = """,
pa AS (SELECT retailer_license_number, game_category, sum(net_ticket_sales_amount) AS s FROM current_sales
       WHERE retailer_license_number IS NOT NULL AND game_category IS NOT NULL GROUP BY ALL),
pr AS (SELECT *, row_number() OVER (PARTITION BY retailer_license_number ORDER BY s DESC NULLS LAST, game_category) AS r,
              sum(s) OVER (PARTITION BY retailer_license_number) AS total FROM pa),
preferred AS (SELECT retailer_license_number, game_category AS preferred_game,
                     s::DOUBLE / NULLIF(total, 0)::DOUBLE AS preferred_share FROM pr WHERE r = 1)"""

SEGMENT_BY_PREFERRED_GAME_SQL = with_current(_PREFERRED_CTE + "\nSELECT * FROM preferred")

_MIX_CTE = """,
ma AS (SELECT retailer_license_number,
              COALESCE(sum(gross_ticket_sales_amount) FILTER (WHERE game_category = 'Scratch'), 0)::DOUBLE
                / NULLIF(sum(gross_ticket_sales_amount), 0)::DOUBLE AS scratch_share
       FROM current_sales WHERE retailer_license_number IS NOT NULL AND game_category IS NOT NULL GROUP BY ALL),
mix AS (SELECT *, CASE WHEN scratch_share IS NULL THEN NULL WHEN scratch_share >= 0.6 THEN 'scratch-led'
                       WHEN scratch_share <= 0.4 THEN 'draw-led' ELSE 'balanced' END AS segment FROM ma)"""

SEGMENT_BY_GAME_MIX_SQL = with_current(_MIX_CTE + "\nSELECT * FROM mix")


def _features_sql() -> str:
    shares = ",\n".join(
        f"       COALESCE(sum(gross_ticket_sales_amount) FILTER (WHERE game_category = '{g}'), 0)::DOUBLE"
        f" / NULLIF(sum(gross_ticket_sales_amount) FILTER (WHERE game_category IS NOT NULL), 0)::DOUBLE"
        f" AS {_share_col(g)}" for g in FEATURE_GAMES)
    return with_current(f""",
m AS (SELECT retailer_license_number, month, sum(net_ticket_sales_amount) AS m FROM current_sales
      WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
ms AS (SELECT retailer_license_number, sum(m) AS total_net_sales, avg(m::DOUBLE) AS mean_monthly_net,
              stddev_pop(m::DOUBLE) AS sd, count(*) AS active_months FROM m GROUP BY ALL),
g AS (SELECT retailer_license_number,
       sum(abs(ticket_returns_amount))::DOUBLE / NULLIF(sum(gross_ticket_sales_amount), 0)::DOUBLE AS return_rate,
{shares}
      FROM current_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL)
SELECT ms.retailer_license_number, total_net_sales, mean_monthly_net, sd / NULLIF(mean_monthly_net, 0) AS cv_monthly_net,
       active_months, g.* EXCLUDE (retailer_license_number)
FROM ms JOIN g USING (retailer_license_number)""")


RETAILER_FEATURES_SQL = _features_sql()

RETAILER_SCORECARD_SQL = with_current(_VOLUME_CTE + _PREFERRED_CTE + _MIX_CTE + """,
s AS (SELECT DISTINCT retailer_license_number FROM current_sales WHERE retailer_license_number IS NOT NULL),
life AS (SELECT retailer_license_number,
                CASE WHEN max(month) < (SELECT max(month) FROM current_sales) THEN 'lapsed'
                     WHEN min(month) > (SELECT max(month) FROM current_sales) - INTERVAL 11 MONTH THEN 'new'
                     ELSE 'active' END AS status
         FROM current_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
y AS (SELECT retailer_license_number, fiscal_year, sum(net_ticket_sales_amount) AS n FROM current_sales
      WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
gr AS (SELECT c.retailer_license_number, c.fiscal_year,
              (c.n - p.n)::DOUBLE / NULLIF(abs(p.n), 0)::DOUBLE AS growth
       FROM y c LEFT JOIN y p ON p.retailer_license_number = c.retailer_license_number AND p.fiscal_year = c.fiscal_year - 1),
lg AS (SELECT retailer_license_number, arg_max(growth, fiscal_year) AS latest_growth FROM gr GROUP BY ALL)
SELECT s.retailer_license_number, v.tier, p.preferred_game, p.preferred_share, x.segment, l.status, lg.latest_growth
FROM s LEFT JOIN volume v USING (retailer_license_number) LEFT JOIN preferred p USING (retailer_license_number)
LEFT JOIN mix x USING (retailer_license_number) LEFT JOIN life l USING (retailer_license_number)
LEFT JOIN lg USING (retailer_license_number)""")
