"""Game categories that sell together at the same store in the same month.

A basket is a store-month; its items are the game categories with positive
summed net sales in it. Purchases themselves are not in the extracts, so
this measures co-selling, not co-purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.operators.baskets import baskets, frequent_itemsets, pair_rules
from lottomart.plans.common import LICENCE, NET
from lottomart.plans.current import current_sales
from lottomart.plans.sql_base import with_current

BASKET = [LICENCE, "month"]


def store_month_baskets(current: DataFrame) -> DataFrame:
    items = (current.where(F.col(LICENCE).isNotNull() & F.col("game_category").isNotNull())
             .groupBy(*BASKET, "game_category").agg(F.sum(NET).alias("s"))
             .where(F.col("s") > 0))
    return baskets(items, BASKET, "game_category")


def rules(current: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    return pair_rules(store_month_baskets(current), min_support, min_confidence)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules(current_sales(spark, data_dir))


def itemsets(current: DataFrame, min_support: float = 0.05) -> DataFrame:
    return frequent_itemsets(store_month_baskets(current), min_support)


def frequent_game_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets(current_sales(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

_ITEMS = """,
items AS (SELECT retailer_license_number, month, game_category FROM current_sales
          WHERE retailer_license_number IS NOT NULL AND game_category IS NOT NULL
          GROUP BY ALL HAVING sum(net_ticket_sales_amount) > 0),
nb AS (SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT retailer_license_number, month FROM items))"""

# Pairs are enumerated here only as an independent cross-check on small data.
BASKET_RULES_SQL = with_current(_ITEMS + """,
single AS (SELECT game_category, count(*) AS c FROM items GROUP BY ALL),
pair AS (SELECT a.game_category AS antecedent, b.game_category AS consequent, count(*) AS c
         FROM items a JOIN items b ON a.retailer_license_number = b.retailer_license_number AND a.month = b.month
                                  AND a.game_category <> b.game_category GROUP BY ALL)
SELECT p.antecedent, p.consequent, p.c / nb.n AS support, p.c::DOUBLE / sa.c AS confidence,
       (p.c::DOUBLE / sa.c) / (sb.c / nb.n) AS lift
FROM pair p JOIN single sa ON sa.game_category = p.antecedent JOIN single sb ON sb.game_category = p.consequent, nb
WHERE p.c / nb.n >= 0.01 AND p.c::DOUBLE / sa.c >= 0.1""")

# Every subset of each basket (baskets hold a handful of categories), counted.
FREQUENT_GAME_ITEMSETS_SQL = with_current(_ITEMS + """,
b AS (SELECT retailer_license_number, month, list_sort(list(game_category)) AS items FROM items GROUP BY ALL),
subsets AS (SELECT list_sort(list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1)) AS s
            FROM b, range(1, CAST(pow(2, len(items)) AS BIGINT)) r(mask))
SELECT s AS items, CAST(len(s) AS INTEGER) AS size, count(*) AS baskets, count(*) / (SELECT n FROM nb) AS support
FROM subsets GROUP BY s HAVING count(*) / (SELECT n FROM nb) >= 0.05""")
