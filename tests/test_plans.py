"""Physical plan shape: broadcasts behind checks, pruned scans, no Python in the hot path."""

import importlib

import pytest

from lottomart.plans import curate, current


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_population_join_is_broadcast(spark, sf_small):
    text = plan_text(curate.prepare(curate.tables.ticket_sales(spark, sf_small),
                                    curate.tables.zip_population(spark, sf_small)))
    assert "BroadcastHashJoin" in text


def test_current_sales_shuffles_once(spark, sf_small):
    df = current.current_sales(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_current_sales_hold_no_table_of_rows(spark, sf_small):
    """Repeats go while the sorted rows pass by; a hash table would have to hold all rows of a task."""
    assert "HashAggregate" not in plan_text(current.current_sales(spark, sf_small))
    sorts = [line for line in plan_text(current.current_sales(spark, sf_small).select("month", "net_ticket_sales_amount")).splitlines() if "Window [" in line]
    assert sorts and not any("retailer_location_county" in line for line in sorts)


def test_scan_reads_only_needed_columns(spark, sf_small):
    from lottomart.plans import trends
    df = trends.sales_by_month(spark, sf_small)
    text = plan_text(df)
    assert "retailer_location_address_2" not in text and "owning_entity_retailer_name" not in text


def test_reports_read_a_stored_current_table(spark, sf_small, tmp_path):
    from lottomart.plans import trends
    path = str(tmp_path / "current")
    want = sorted(map(tuple, trends.sales_by_month(spark, sf_small).collect()))
    current.save_current(current.current_sales(spark, sf_small), path)
    spark.conf.set(current.STORED_CURRENT, path)
    try:
        assert sorted(map(tuple, trends.sales_by_month(spark, "/no/raw/tables").collect())) == want
    finally:
        spark.conf.unset(current.STORED_CURRENT)
