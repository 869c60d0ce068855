"""Scratch demand: beats repeating the latest value, and never looks at the predicted month."""

import pytest
from pyspark.sql import functions as F

from lottomart.plans.current import current_sales
from lottomart.plans.demand import PRICE, scratch_demand
from lottomart.sources.workspace import materialize

KEY = ["retailer_license_number", PRICE, "month"]


def test_demand_on_later_months(spark, sf_medium):
    current = materialize(current_sales(spark, sf_medium))
    got = scratch_demand(current).toPandas().sort_values(KEY)
    assert not got.duplicated(KEY).any() and (got.predicted >= 0).all()
    past = (current.where("game_category = 'Scratch' AND ticket_price > 0").groupBy(*KEY)
            .agg(F.sum("gross_ticket_sales_amount").cast("double").alias("y")).where("y IS NOT NULL").toPandas().sort_values(KEY))
    past["latest"] = past.groupby(KEY[:2]).y.shift(1)
    both = got.dropna(subset="actual").merge(past, on=KEY)
    assert len(both) == got.actual.notna().sum() >= 1000
    assert (both.predicted - both.y).abs().sum() < 0.8 * (both.latest - both.y).abs().sum()

    cut = sorted(got.month.unique())[6]
    gross = F.col("gross_ticket_sales_amount")
    changed = current.withColumn("gross_ticket_sales_amount", F.when(F.col("month") >= F.lit(cut), (gross * 3).cast("decimal(20,2)")).otherwise(gross))
    again = got.merge(scratch_demand(changed).toPandas(), on=KEY)
    early = again.month <= cut
    assert again.predicted_x[early].tolist() == pytest.approx(again.predicted_y[early].tolist())
    assert (again.predicted_x[~early] - again.predicted_y[~early]).abs().max() > 1


def test_no_sales(spark, sf_small):
    assert scratch_demand(current_sales(spark, sf_small).limit(0)).collect() == []
