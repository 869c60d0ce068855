"""What moves sales: stores and games gained or lost between years, and promotional tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.functions.parsing import parse_amount
from lottomart.plans.common import GROSS, LICENCE, NET, money_total, ratio
from lottomart.plans.current import current_sales, current_sales_of
from lottomart.plans.sql_base import with_current
from lottomart.sources import tables

GAME = "game_category"
PROMOTION = "promotional_tickets_amount"


def growth_drivers(current: DataFrame) -> DataFrame:
    """Each fiscal year's change in net sales, split by what stores and games came, went or stayed.

    Every yearly total counts once for its own year and once as the next
    year's past, so both sides of a comparison meet in plain aggregates: per
    store and game, then per store, then per year.
    """
    cells = current.groupBy("fiscal_year", LICENCE, GAME).agg(F.coalesce(F.sum(NET), F.lit(0)).alias("net"))
    sides = F.explode(F.array(
        F.struct(F.col("fiscal_year").alias("year"), F.lit(True).alias("is_now")),
        F.struct((F.col("fiscal_year") + 1).alias("year"), F.lit(False).alias("is_now"))))
    in_now, in_past = F.bool_or("side.is_now"), F.bool_or(~F.col("side.is_now"))
    now = F.coalesce(F.sum(F.when(F.col("side.is_now"), F.col("net"))), F.lit(0))
    past = F.coalesce(F.sum(F.when(~F.col("side.is_now"), F.col("net"))), F.lit(0))
    games = (cells.select(LICENCE, GAME, "net", sides.alias("side"))
             .groupBy("side.year", LICENCE, GAME)
             .agg(in_now.alias("in_now"), in_past.alias("in_past"), now.alias("now"), past.alias("past")))
    change = F.col("now") - F.col("past")
    stores = games.groupBy("year", LICENCE).agg(
        F.bool_or("in_now").alias("in_now"), F.bool_or("in_past").alias("in_past"),
        F.sum("now").alias("now"), F.sum("past").alias("past"),
        F.sum(F.when(~F.col("in_past"), change)).alias("added"),
        F.sum(F.when(~F.col("in_now"), change)).alias("dropped"),
        F.sum(F.when(F.col("in_now") & F.col("in_past"), change)).alias("same"))
    known = F.col(LICENCE).isNotNull()
    stayed = known & F.col("in_now") & F.col("in_past")

    def total(condition, amount, name):
        return money_total(F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))).alias(name)

    years = stores.groupBy(F.col("year").alias("fiscal_year")).agg(
        F.bool_or("in_now").alias("in_now"), F.bool_or("in_past").alias("in_past"),
        money_total(F.sum("now")).alias("net_sales"), money_total(F.sum("past")).alias("previous_sales"),
        total(known & ~F.col("in_past"), change, "new_stores"),
        total(known & ~F.col("in_now"), change, "lost_stores"),
        total(stayed, F.col("added"), "added_games"), total(stayed, F.col("dropped"), "dropped_games"),
        total(stayed, F.col("same"), "same_games"), total(~known, change, "no_licence"))
    return years.where(F.col("fiscal_year").isNotNull() & F.col("in_now") & F.col("in_past")).drop("in_now", "in_past")


def sales_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_drivers(current_sales(spark, data_dir))


def promotion_effect(current: DataFrame) -> DataFrame:
    """Per game, sales of stores' promoted months against the same stores' other months.

    ``current`` also holds the parsed promotional amount. A store counts for
    a game when it has months of both kinds; its mean over the months without
    promotion is what a promoted month was expected to sell.
    """
    amount = F.col(PROMOTION)
    months = (current.where(F.col(LICENCE).isNotNull() & F.col(GAME).isNotNull())
              .groupBy(LICENCE, GAME, "month")
              .agg(F.sum(GROSS).alias("gross"), F.coalesce(F.bool_or(amount != 0), F.lit(False)).alias("promoted"),
                   F.sum(F.abs(amount)).alias("value"))
              .where(F.col("gross").isNotNull()))
    on = F.col("promoted")
    stores = months.groupBy(LICENCE, GAME).agg(
        F.count_if(on).alias("months"), F.sum(F.when(on, F.col("value"))).alias("value"),
        F.sum(F.when(on, F.col("gross"))).alias("gross"),
        F.avg(F.when(~on, F.col("gross").cast("double"))).alias("usual"))
    both = stores.where((F.col("months") > 0) & F.col("usual").isNotNull())
    games = both.groupBy(GAME).agg(
        F.count(F.lit(1)).alias("stores"), F.sum("months").alias("promoted_months"),
        money_total(F.sum("value")).alias("promotion_value"), money_total(F.sum("gross")).alias("promoted_gross"),
        F.sum(F.col("usual") * F.col("months")).alias("expected_gross"))
    return games.withColumn("lift", ratio("promoted_gross", "expected_gross") - 1)


def promotion_effect_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = tables.ticket_sales(spark, data_dir)
    return promotion_effect(current_sales_of(sales, extra={PROMOTION: parse_amount(PROMOTION)}))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

SALES_GROWTH_DRIVERS_SQL = with_current(""",
c AS (SELECT fiscal_year AS y, retailer_license_number AS l, game_category AS g,
             COALESCE(sum(net_ticket_sales_amount), 0) AS n FROM current_sales GROUP BY ALL),
ys AS (SELECT DISTINCT y FROM c WHERE y - 1 IN (SELECT y FROM c)),
now AS (SELECT c.*, EXISTS (FROM c p WHERE p.y = c.y - 1 AND p.l = c.l) AS store,
               EXISTS (FROM c p WHERE p.y = c.y - 1 AND p.l = c.l AND p.g IS NOT DISTINCT FROM c.g) AS game FROM c),
past AS (SELECT c.y + 1 AS y, c.l, c.g, c.n, EXISTS (FROM c p WHERE p.y = c.y + 1 AND p.l = c.l) AS store,
                EXISTS (FROM c p WHERE p.y = c.y + 1 AND p.l = c.l AND p.g IS NOT DISTINCT FROM c.g) AS game FROM c),
a AS (SELECT *, n AS cur, 0 AS prev FROM now UNION ALL SELECT *, 0, n FROM past)
SELECT y AS fiscal_year, sum(cur) AS net_sales, sum(prev) AS previous_sales,
       COALESCE(sum(cur) FILTER (l IS NOT NULL AND NOT store), 0) AS new_stores,
       COALESCE(-sum(prev) FILTER (l IS NOT NULL AND NOT store), 0) AS lost_stores,
       COALESCE(sum(cur) FILTER (store AND NOT game), 0) AS added_games,
       COALESCE(-sum(prev) FILTER (store AND NOT game), 0) AS dropped_games,
       COALESCE(sum(cur - prev) FILTER (store AND game), 0) AS same_games,
       COALESCE(sum(cur - prev) FILTER (l IS NULL), 0) AS no_licence
FROM a WHERE y IN (SELECT y FROM ys) GROUP BY y""")

PROMOTION_EFFECT_BY_GAME_SQL = with_current(""",
m AS (SELECT retailer_license_number AS l, game_category, month, sum(gross_ticket_sales_amount) AS g,
             COALESCE(bool_or(promotional_tickets_amount <> 0), false) AS p, sum(abs(promotional_tickets_amount)) AS v
      FROM current_sales WHERE l IS NOT NULL AND game_category IS NOT NULL GROUP BY ALL HAVING g IS NOT NULL),
o AS (SELECT l, game_category, avg(g::DOUBLE) AS usual FROM m WHERE NOT p GROUP BY ALL)
SELECT game_category, count(DISTINCT l) AS stores, count(*) AS promoted_months, sum(v) AS promotion_value,
       sum(g) AS promoted_gross, sum(usual) AS expected_gross, sum(g)::DOUBLE / NULLIF(sum(usual), 0) - 1 AS lift
FROM m JOIN o USING (l, game_category) WHERE p GROUP BY game_category""", extra=(PROMOTION,))
