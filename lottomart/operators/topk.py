"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    The rank filter sits directly on ``row_number`` so Spark plans a
    WindowGroupLimit and keeps only k rows per group before the final sort.
    Callers pass an aggregated frame (one row per entity), never raw facts.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
