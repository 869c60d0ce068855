"""Period-over-period growth by a window over a period index.

The window's range holds exactly the period ``step`` earlier, so a missing
period gives NULL instead of silently comparing with an older one (which
``lag`` would do). Series are aggregated first: one has a row per period, so
its length is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(d: Column | str) -> Column:
    """Months since year 0 for a date: consecutive months differ by one."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d) - 1


def quarter_index(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 4 + F.quarter(d) - 1


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / |previous| as double; NULL when previous is NULL or 0."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide((cur - prev).cast("double"), F.abs(prev).cast("double"))


def with_previous(df: DataFrame, keys: list[str], index: Column, value: str,
                  step: int = 1, previous: str = "previous") -> DataFrame:
    """Add the value of the same keys ``step`` periods earlier (NULL if absent).

    ``df`` has one row per keys and period; ``index`` numbers periods so
    that adjacent ones differ by one. NULL is a key value like any other.
    """
    earlier = Window.partitionBy(*keys).orderBy("_idx").rangeBetween(-step, -step)
    value_then = F.when(F.col("_idx").isNotNull(), F.max(value).over(earlier))
    return df.withColumn("_idx", index).withColumn(previous, value_then).drop("_idx")


def growth(df: DataFrame, keys: list[str], index: Column, value: str, step: int = 1,
           previous: str = "previous", rate: str = "growth") -> DataFrame:
    """``with_previous`` plus the growth rate against it."""
    out = with_previous(df, keys, index, value, step, previous)
    return out.withColumn(rate, growth_rate(value, previous))
