"""Column functions on small hand-made inputs, including malformed text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lottomart.functions import parsing as P
from lottomart.functions.regions import county_region, default_region_counties
from lottomart.functions.retail import negative_flag, price_label, retailer_group, retailer_type, unit_count


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts_accept_only_plain_decimals(spark):
    got = one_col(spark, ["1.005", "-1.005", "$1,200.50", "1234", "", None, " 12.5", "+3.10", "1.2.3"],
                  P.parse_amount)
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, Decimal("1234.00"), None, None, None,
                   Decimal("3.10"), None]


def test_month_end_is_exact(spark):
    got = one_col(spark, ["01/31/2021", "1/31/2021", "02/30/2021", "2021-01-31", "n/a", None],
                  P.parse_month_end)
    assert got == [dt.date(2021, 1, 31), None, None, None, None, None]


def test_population_digits_only(spark):
    assert one_col(spark, ["12345", "12,345", "", None, "75123.0"], P.parse_count) == [12345, None, None, None, None]
    assert one_col(spark, ["12,345", "7", "1,2"], P.parse_grouped_count) == [12345, 7, 12]


def test_missing_key_sentinel(spark):
    assert one_col(spark, [None, "", " 75001", "75001"], P.normalize_key) == ["UNKNOWN", "UNKNOWN", " 75001", "75001"]


def test_region_lookup_lowercases_without_trimming(spark):
    got = one_col(spark, ["HARRIS", "Houston", "DeWitt", "De Witt", " Travis", None, "austin"], county_region)
    assert got == ["Upper Gulf Coast", "East Texas", "South Texas", "Unknown", "Unknown", "Unknown",
                   "Upper Gulf Coast"]


def test_lookup_has_every_county_once():
    regions = default_region_counties()
    counties = [c for cs in regions.values() for c in cs]
    assert len(regions) == 7 and len(counties) == 254 == len(set(counties))


def test_ticket_counts_and_flags(spark):
    df = spark.createDataFrame(
        [(Decimal("-20.00"), Decimal("5.00")), (Decimal("10.00"), Decimal("3.00")), (Decimal("10.00"), Decimal("0.00")),
         (Decimal("10.00"), Decimal("-1.00")), (Decimal("10.00"), None), (None, Decimal("5.00"))],
        "net decimal(20,2), price decimal(10,2)")
    out = df.select(unit_count("net", "price").alias("sold"), negative_flag("net").alias("neg"),
                    price_label("price").alias("label"))
    assert out.schema["sold"].dataType.simpleString() == "decimal(33,13)"
    rows = out.collect()
    assert [r.sold for r in rows] == [Decimal("4"), Decimal("3.3333333333333"), 0, 0, 0, None]
    assert [r.neg for r in rows] == [1, 0, 0, 0, 0, 0]
    assert rows[0].label == "5.00"


def test_retailer_group_and_type(spark):
    df = spark.createDataFrame([(7, 7, "Own"), (1, 9, "Acme"), (None, 9, "Acme"), (1, None, None)],
                               "lic bigint, own bigint, name string")
    rows = df.select(retailer_group("lic", "own", "name").alias("g"), retailer_type("lic", "own").alias("t")).collect()
    assert [r.g for r in rows] == ["Self-Owned Retailer", "Acme", "Acme", None]
    assert [r.t for r in rows] == ["Independent", "Chain", "Unknown", "Unknown"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert df.select(P.utc_date("ts")).first()[0] == dt.date(2020, 1, 31)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(P.utc_date("ts")).first()[0] == dt.date(2020, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
