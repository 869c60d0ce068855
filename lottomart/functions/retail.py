"""Derived sales columns: retailer grouping, ticket counts and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SELF_OWNED = "Self-Owned Retailer"
INDEPENDENT = "Independent"
CHAIN = "Chain"
UNKNOWN_TYPE = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def retailer_group(license_no: Column | str, owner_no: Column | str,
                   owner_name: Column | str) -> Column:
    """'Self-Owned Retailer' when the licence is its own owner, else the owner's name."""
    return F.when(_col(license_no) == _col(owner_no), F.lit(SELF_OWNED)).otherwise(_col(owner_name))


def retailer_type(license_no: Column | str, owner_no: Column | str) -> Column:
    """'Independent' (own owner), 'Chain' (another owner) or 'Unknown' (a number missing)."""
    lic, own = _col(license_no), _col(owner_no)
    return (F.when(lic.isNull() | own.isNull(), F.lit(UNKNOWN_TYPE))
            .when(lic == own, F.lit(INDEPENDENT))
            .otherwise(F.lit(CHAIN)))


def unit_count(amount: Column | str, price: Column | str) -> Column:
    """Tickets represented by an amount: |amount| / price when price > 0, else 0.

    decimal(20,2) / decimal(10,2) yields decimal(33,13), rounded half up.
    A NULL amount with a positive price stays NULL.
    """
    a, p = _col(amount), _col(price)
    return F.when(p > 0, F.abs(a) / p).otherwise(F.lit(0))


def negative_flag(amount: Column | str) -> Column:
    """1 when the amount is below zero, else 0 (NULL gives 0)."""
    return F.when(_col(amount) < 0, F.lit(1)).otherwise(F.lit(0))


def price_label(price: Column | str) -> Column:
    """A decimal price as text with its two decimals, e.g. '5.00'."""
    return _col(price).cast("string")
