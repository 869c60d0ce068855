"""Maintained tables: revision merges, ownership history updates, quarantine and published marts."""

import tempfile

from pyspark.sql import functions as F

from lottomart.plans import current, lifecycle, quality
from lottomart.sources import tables


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_extracts_in_two_steps_equals_one_merge(spark, sf_small):
    sales = tables.ticket_sales(spark, sf_small)
    cutoff = F.unix_seconds("loaded_at") < 1640995200  # 2022-01-01 UTC
    stored = current.current_sales_of(sales.where(cutoff))
    merged = current.merge_into_current(stored, sales.where(~cutoff))
    assert same_rows(merged, current.current_sales_of(sales))


def test_ownership_history_update_touches_only_new_stores(spark, sf_small):
    sales = tables.ticket_sales(spark, sf_small)
    cutoff = F.unix_seconds("loaded_at") < 1640995200
    old_current = current.current_sales_of(sales.where(cutoff))
    stored = lifecycle.ownership_periods(old_current)
    extract = sales.where(~cutoff)
    full_current = current.current_sales_of(sales)
    updated = lifecycle.update_ownership_history(stored, full_current, extract)
    assert same_rows(updated, lifecycle.ownership_periods(full_current))


def test_quarantine_splits_rows(spark, sf_small):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/q"
    sales = tables.ticket_sales(spark, sf_small)
    passed = quality.quarantine(sales, out)
    held = spark.read.parquet(out)
    assert passed.count() + held.count() == sales.count()
    assert held.where(F.size("issues") == 0).count() == 0
    assert held.count() == quality.failing_rows(sales).count()


def test_partition_scoped_upsert(spark, sf_small):
    root = tempfile.mkdtemp(prefix="upsert-")
    sales = tables.ticket_sales(spark, sf_small)
    cutoff = F.unix_seconds("loaded_at") < 1640995200
    current.upsert_extract(spark, sales.where(cutoff), f"{root}/current", f"{root}/stage1")
    result = current.upsert_extract(spark, sales.where(~cutoff), f"{root}/current", f"{root}/stage2")
    assert same_rows(result, current.current_sales_of(sales))
    again = current.upsert_extract(spark, sales.where(~cutoff), f"{root}/current", f"{root}/stage3")
    assert same_rows(again, current.current_sales_of(sales))
