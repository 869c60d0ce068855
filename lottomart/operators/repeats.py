"""Removal of exact repeats without moving whole rows between tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_identity(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, _row_a and _row_b: equal for rows equal in all ``columns``; n other rows share both with a chance of about n^2 in 10^38."""
    values = [F.col(f"`{c}`") for c in columns]
    marked = [*values, *(v.isNull() for v in values)]  # a hash passes over nulls, so where they stand is hashed as well
    return [F.xxhash64(*marked).alias("_row_a"), F.xxhash64(*reversed(marked)).alias("_row_b")]


def distinct_rows(rows: DataFrame, kept: list[str], together: str | None = None) -> DataFrame:
    """The ``kept`` columns of every distinct row; the others are compared by their hashes and never shuffled.

    With ``together``, one of the kept columns, the same shuffle also puts rows in
    the order of its values, so that each task holds one value or a few neighbours.
    Repeats then go while the sorted rows pass by, without a hash table of them.
    """
    marked = rows.select(*kept, *row_identity(rows.columns))
    if together:
        alike = Window.partitionBy("_row_a", together).orderBy("_row_b")
        previous = marked.repartitionByRange(together, "_row_a").withColumn("_previous", F.lag("_row_b").over(alike))
        return previous.where(F.col("_previous").isNull() | (F.col("_previous") != F.col("_row_b"))).select(*kept)
    return marked.distinct().select(*kept)
