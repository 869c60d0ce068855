"""Reports on customers' purchases as the store terminals send them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.operators.growth import month_index
from lottomart.plans.common import LICENCE, ratio
from lottomart.sources import tables
from lottomart.sources.workspace import materialize


def sale_day() -> Column:
    """The UTC day of ``purchased_at``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("purchased_at") / 86400).cast("int"))


def launch_uptake(purchases: DataFrame) -> DataFrame:
    """Months from a game's first sale until half of the month's active stores sell it.

    Months are UTC. A game first sold in the earliest month of the data may be
    older than the data, so its launch counts as not seen.
    """
    sold = (purchases.where("retailer_license_number is not null and purchased_at is not null")
            .select(F.trunc(sale_day(), "month").alias("month"), "retailer_license_number", "game_category").distinct())
    active = (sold.select("month", "retailer_license_number").distinct()
              .groupBy("month").agg(F.count("*").alias("active")))
    reach = (sold.where("game_category is not null").groupBy("game_category", "month").agg(F.count("*").alias("selling"))
             .join(active, "month"))
    games = reach.groupBy("game_category").agg(
        F.min("month").alias("first_month"),
        F.min(F.when(2 * F.col("selling") >= F.col("active"), F.col("month"))).alias("half_month"))
    start = active.agg(F.min("month").alias("start"))
    return games.join(F.broadcast(start)).select(
        "game_category", "first_month", "half_month",
        F.months_between("half_month", "first_month").cast("int").alias("months_to_half"),
        (F.col("first_month") > F.col("start")).alias("launch_seen"))


def game_launch_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    return launch_uptake(tables.read_table(spark, data_dir, "ticket_purchases"))


def bought_together(purchases: DataFrame) -> DataFrame:
    """Rules between two games of one purchase, with support, confidence and lift.

    Purchases are first counted by the set of games they hold. There are few
    such sets, so pairs are formed on a small table and not per purchase.
    Purchases without any named game are left out.
    """
    sets = (purchases.where("purchase_id is not null and game_category is not null")
            .groupBy("purchase_id").agg(F.sort_array(F.collect_set("game_category")).alias("games"))
            .groupBy("games").agg(F.count("*").alias("n")))
    total = sets.agg(F.sum("n").alias("total"))
    single = sets.select(F.explode("games").alias("game"), "n").groupBy("game").agg(F.sum("n").alias("sold"))
    pairs = (sets.select("games", F.explode("games").alias("antecedent"), "n")
             .select("antecedent", F.explode("games").alias("consequent"), "n").where("antecedent <> consequent")
             .groupBy("antecedent", "consequent").agg(F.sum("n").alias("purchases")))
    joined = (pairs.join(single.toDF("antecedent", "first_sold"), "antecedent").join(single.toDF("consequent", "second_sold"), "consequent")
              .join(F.broadcast(total)))
    return joined.select(
        "antecedent", "consequent", "purchases", (F.col("purchases") / F.col("total")).alias("support"),
        (F.col("purchases") / F.col("first_sold")).alias("confidence"),
        (F.col("purchases") / F.col("first_sold") / (F.col("second_sold") / F.col("total"))).alias("lift"))


def true_co_purchase_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(tables.read_table(spark, data_dir, "ticket_purchases"))


def new_game_effects(purchases: DataFrame) -> DataFrame:
    """How a new game changes the sales of a store's other games, against stores that don't sell it yet.

    Stores that take up the game in a month are compared, over the three
    months before and the three from then on, with stores that stay without
    it throughout; both must sell something in all six months. A game sold in
    the earliest month of the data isn't new.

    Purchases are summed per store, month and game in one shuffle, and placed
    by store, so all later work per store stays where it is. The tickets of
    the stores without the game are those of all stores less those of its
    sellers, which saves pairing every store with every game it never sold.
    """
    lines = (purchases.where("retailer_license_number is not null and game_category is not null and purchased_at is not null")
             .dropDuplicates(["purchase_id", "line_number"]))
    monthly = materialize(lines.groupBy(LICENCE, month_index(sale_day()).alias("m"), "game_category")
                          .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("tickets")).repartition(LICENCE))
    start = monthly.agg(F.min("m").alias("start"))
    launch = F.explode(F.sequence(F.col("m") - 2, F.col("m") + 3)).alias("launch")  # each month serves six launch months
    steady = (monthly.select(LICENCE, "m").distinct().select(LICENCE, launch)
              .groupBy(LICENCE, "launch").agg(F.count("*").alias("n")).where("n = 6").drop("n"))
    around = (monthly.select(LICENCE, "game_category", "m", "tickets", launch).groupBy(LICENCE, "launch", F.col("game_category").alias("other_game"))
              .agg(F.sum(F.when(F.col("m") < F.col("launch"), F.col("tickets")).otherwise(0)).alias("before"),
                   F.sum(F.when(F.col("m") >= F.col("launch"), F.col("tickets")).otherwise(0)).alias("after"))
              .join(steady, [LICENCE, "launch"]))
    new = monthly.groupBy("game_category").agg(F.min("m").alias("m")).join(F.broadcast(start)).where("m > start").select("game_category")
    sellers = (monthly.join(new, "game_category", "left_semi")
               .groupBy(LICENCE, F.col("game_category").alias("new_game")).agg(F.min("m").alias("since")))
    takers = (sellers.withColumnRenamed("since", "launch").join(steady, [LICENCE, "launch"])
              .groupBy("new_game", "launch").agg(F.count("*").alias("stores")))
    takes = F.col("since") == F.col("launch")
    sold = (around.join(sellers, LICENCE).where("since <= launch + 2").groupBy("new_game", "launch", "other_game").agg(
        F.sum("before").alias("sellers_before"), F.sum("after").alias("sellers_after"),
        F.sum(F.when(takes, F.col("before"))).alias("taken_before"), F.sum(F.when(takes, F.col("after"))).alias("taken_after")))
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    compared = (takers.join(around.groupBy("launch", "other_game").agg(F.sum("before").alias("before"), F.sum("after").alias("after")), "launch")
                .where("other_game <> new_game").join(sold, ["new_game", "launch", "other_game"], "left")
                .withColumns({"others_before": F.col("before") - known("sellers_before"), "others_after": F.col("after") - known("sellers_after")})
                .where("others_before > 0"))
    effects = compared.groupBy("new_game", "other_game").agg(
        F.sum("stores").alias("stores"), F.sum(known("taken_before")).alias("tickets_before"), F.sum(known("taken_after")).alias("tickets_after"),
        F.sum(known("taken_before").cast("double") * F.col("others_after") / F.col("others_before")).alias("expected_after"))
    return effects.withColumn("effect", ratio("tickets_after", "expected_after") - 1)


def new_game_effect_on_others(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_game_effects(tables.read_table(spark, data_dir, "ticket_purchases"))


# Reference SQL (DuckDB) over the raw table.
NEW_GAME_EFFECT_ON_OTHERS_SQL = """
WITH lines AS (
    SELECT DISTINCT purchase_id, line_number, retailer_license_number AS store, game_category AS game, quantity,
           CAST(12 * year(make_timestamp(epoch_us(purchased_at))) + month(make_timestamp(epoch_us(purchased_at))) AS INTEGER) AS m
    FROM ticket_purchases WHERE retailer_license_number IS NOT NULL AND game_category IS NOT NULL AND purchased_at IS NOT NULL),
launches AS (SELECT DISTINCT m AS u FROM lines),
steady AS (SELECT store, u FROM lines JOIN launches ON m BETWEEN u - 3 AND u + 2 GROUP BY store, u HAVING count(DISTINCT m) = 6),
new AS (SELECT game AS new_game FROM lines GROUP BY game HAVING min(m) > (SELECT min(m) FROM lines)),
since AS (SELECT store, game AS new_game, min(m) AS since FROM lines GROUP BY ALL),
sides AS (SELECT new_game, store, u, coalesce(since = u, false) AS taker
          FROM steady CROSS JOIN new LEFT JOIN since USING (store, new_game) WHERE since IS NULL OR since = u OR since > u + 2),
takers AS (SELECT new_game, u, count(*) AS stores FROM sides WHERE taker GROUP BY ALL),
sums AS (SELECT new_game, u, game AS other_game,
                coalesce(sum(quantity) FILTER (WHERE taker AND m < u), 0) AS tb, coalesce(sum(quantity) FILTER (WHERE taker AND m >= u), 0) AS ta,
                coalesce(sum(quantity) FILTER (WHERE NOT taker AND m < u), 0) AS ob, coalesce(sum(quantity) FILTER (WHERE NOT taker AND m >= u), 0) AS oa
         FROM sides JOIN lines USING (store) WHERE m BETWEEN u - 3 AND u + 2 AND game <> new_game GROUP BY ALL)
SELECT new_game, other_game, CAST(sum(stores) AS BIGINT) AS stores, CAST(sum(tb) AS BIGINT) AS tickets_before, CAST(sum(ta) AS BIGINT) AS tickets_after,
       sum(tb::DOUBLE * oa::DOUBLE / ob::DOUBLE) AS expected_after, sum(ta)::DOUBLE / NULLIF(sum(tb::DOUBLE * oa::DOUBLE / ob::DOUBLE), 0) - 1 AS effect
FROM sums JOIN takers USING (new_game, u) WHERE ob > 0 GROUP BY ALL
"""
TRUE_CO_PURCHASE_BASKETS_SQL = """
WITH lines AS (SELECT DISTINCT purchase_id, game_category AS game FROM ticket_purchases
               WHERE purchase_id IS NOT NULL AND game_category IS NOT NULL),
total AS (SELECT count(DISTINCT purchase_id) AS n FROM lines),
single AS (SELECT game, count(*) AS n FROM lines GROUP BY game),
pairs AS (SELECT a.game AS antecedent, b.game AS consequent, count(*) AS n
          FROM lines a JOIN lines b ON a.purchase_id = b.purchase_id AND a.game <> b.game GROUP BY ALL)
SELECT antecedent, consequent, pairs.n AS purchases, pairs.n / total.n AS support, pairs.n / x.n AS confidence,
       pairs.n / x.n / (y.n / total.n) AS lift
FROM pairs JOIN single x ON x.game = antecedent JOIN single y ON y.game = consequent, total
"""
GAME_LAUNCH_UPTAKE_SQL = """
WITH sold AS (
    SELECT DISTINCT CAST(date_trunc('month', make_timestamp(epoch_us(purchased_at))) AS DATE) AS month,
           retailer_license_number AS store, game_category AS game
    FROM ticket_purchases WHERE retailer_license_number IS NOT NULL AND purchased_at IS NOT NULL),
active AS (SELECT month, count(DISTINCT store) AS n FROM sold GROUP BY month),
reach AS (SELECT game, month, count(*) AS n FROM sold WHERE game IS NOT NULL GROUP BY game, month),
games AS (
    SELECT game, min(month) AS first_month, min(month) FILTER (WHERE 2 * reach.n >= active.n) AS half_month
    FROM reach JOIN active USING (month) GROUP BY game)
SELECT game AS game_category, first_month, half_month,
       CAST(date_diff('month', first_month, half_month) AS INTEGER) AS months_to_half,
       first_month > (SELECT min(month) FROM active) AS launch_seen
FROM games
"""
