"""Small helpers shared by the analytic jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NET = "net_ticket_sales_amount"
GROSS = "gross_ticket_sales_amount"
RETURNS = "ticket_returns_amount"
TICKETS = "number_of_ticket_sold"
LICENCE = "retailer_license_number"
OWNER = "owning_entity_retailer_number"
SCRATCH = "Scratch"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when either is NULL or den is 0."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def money_total(c: Column | str) -> Column:
    """A re-aggregated money sum at the width of a single sum, decimal(30,2)."""
    return col(c).cast("decimal(30,2)")


def net_sales() -> Column:
    """Sum of net sales; NULLs ignored, NULL when all inputs are NULL."""
    return F.sum(NET).alias("net_sales")


def stores() -> Column:
    """Distinct non-NULL licences."""
    return F.count_distinct(LICENCE)


def scratch_share(item: str = "game_category", amount: str = GROSS,
                  scratch: str = SCRATCH) -> Column:
    """Scratch gross over gross of rows with a known category, as double."""
    num = F.coalesce(F.sum(F.when(F.col(item) == scratch, F.col(amount))), F.lit(0))
    den = F.sum(F.when(F.col(item).isNotNull(), F.col(amount)))
    return ratio(num, den)


def with_grand_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate (grand totals) to every row of ``df``.

    ``totals`` is a global aggregate, which always has exactly one row, so
    broadcasting it is safe at any data size.
    """
    return df.join(F.broadcast(totals), how="inner")
