"""Properties: idempotent repair, shares that sum to one, partition-independent results, parsing model."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lottomart.functions.parsing import parse_amount
from lottomart.plans import curate, trends
from lottomart.plans.current import current_sales
from lottomart.sources import tables


def test_name_repair_keeps_rows_and_is_idempotent(spark, sf_small):
    prepared = curate.prepare(tables.ticket_sales(spark, sf_small), tables.zip_population(spark, sf_small))
    once = curate.repair_names(prepared)
    twice = curate.repair_names(once)
    assert once.count() == prepared.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_shares_sum_to_one(spark, sf_small):
    cur = current_sales(spark, sf_small)
    sums = (trends.region_game_shares(cur).where(F.col("share").isNotNull())
            .groupBy("region", "fiscal_year").agg(F.sum("share").alias("s")).collect())
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
    pop = trends.popularity(cur).groupBy("fiscal_year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in pop if r.s is not None)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, trends.sales_by_month(spark, sf_small).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def model_amount(text):
    """Reference model: plain signed decimals rounded half up to cents, else None."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if len(value.as_tuple().digits) <= 20 and abs(value) < Decimal(10) ** 18 else None


amount_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[+-]?[0-9]{1,8}(\.[0-9]{1,4})?\Z"),
    st.from_regex(r"\A\$?-?[0-9,]{0,9}(\.[0-9]{0,3})?\Z"),
    st.text(alphabet=" 0123456789.,$-+ab", max_size=10),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=60))
def test_amount_parsing_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [model_amount(t) for t in texts]
