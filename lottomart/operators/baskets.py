"""Market-basket analysis with Spark ML's parallel FP-growth.

Baskets are built with a grouped ``collect_set`` (one set of items per
basket); FP-growth then mines frequent itemsets and association rules in
parallel without enumerating item pairs per basket.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottomart.sources.workspace import materialize


def baskets(rows: DataFrame, basket: list[str], item: str) -> DataFrame:
    """One row per basket with its distinct non-NULL items; empty baskets are dropped."""
    return (rows.where(F.col(item).isNotNull()).groupBy(*basket)
            .agg(F.collect_set(item).alias("items"))
            .where(F.size("items") > 0))


def _model(b: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(b)


def frequent_itemsets(b: DataFrame, min_support: float) -> DataFrame:
    """Every itemset in at least ``min_support`` of the baskets: sorted items, size, count, support.

    The baskets (one small row per basket) are checkpointed so counting them
    and mining them read the source once, and a later call sees new data.
    """
    b = materialize(b)
    n = b.count()
    sets = _model(b, min_support, 1.0).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("baskets"), (F.col("freq") / F.lit(float(n))).alias("support"))


def pair_rules(b: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules A -> B between single items with support, confidence and lift."""
    rules = _model(materialize(b), min_support, min_confidence).associationRules
    return (rules.where(F.size("antecedent") == 1)
            .select(F.col("antecedent")[0].alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "support", "confidence", "lift"))
