"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast. Dimensions
# here are lookups keyed by ZIP code, licence or owner; a few million narrow
# rows fit comfortably in executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is checked to be small.

    Beyond the bound the plain DataFrame is returned and Spark plans a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def enrich(fact: DataFrame, dim: DataFrame, on: str | list[str],
           max_rows: int = DEFAULT_BROADCAST_ROWS, require_unique: bool = False) -> DataFrame:
    """Left-join a dimension onto a fact table, broadcasting a checked-small dimension.

    Unmatched fact rows get NULL dimension columns; a key repeated in the
    dimension repeats the fact row, unless ``require_unique`` is set, in
    which case a repeated key raises ValueError before the join.
    """
    if require_unique:
        keys = [on] if isinstance(on, str) else list(on)
        repeated = dim.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise ValueError(f"dimension keys appear more than once: {[tuple(r)[:-1] for r in repeated]}")
    return fact.join(broadcast_if_bounded(dim, max_rows), on, "left")
