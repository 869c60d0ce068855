"""Exact repeats are found without shuffling whole rows."""

from lottomart.operators.canonical import apply_canonical, canonical_names
from lottomart.operators.repeats import distinct_rows
from lottomart.plans import curate, quality


def test_rows_differing_anywhere_stay(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("a", "", 1), (None, None, None), (None, None, None), ("a", None, 2)]
    table = spark.createDataFrame(rows, "first string, second string, `n.o` int")
    assert sorted(map(tuple, distinct_rows(table, ["first"]).fillna("-").collect())) == [("-",), ("-",), ("a",), ("a",), ("a",)]


def test_reports_shuffle_only_what_they_show(spark, sf_small):
    """A shuffled column shows up as a grouping key of the repeat removal."""
    for job in (curate.canonical_location_names, curate.name_variant_report, curate.canonical_owner_names, curate.sales_by_region_fiscal_year, quality.data_quality_summary, quality.late_arrival_report, quality.retailer_dimension):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        keys = [line for line in plan.splitlines() if "HashAggregate(keys=" in line or "Exchange hashpartitioning" in line]
        assert keys and not any("retailer_location_address_1" in line for line in keys), job


def test_curation_shuffles_no_dropped_column(spark, sf_small):
    prepared = curate.prepare(curate.tables.ticket_sales(spark, sf_small), curate.tables.zip_population(spark, sf_small))
    keys = [line for line in prepared._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys=" in line]
    assert keys and not any("retailer_number_and_location_name" in line for line in keys)


def test_curation_by_year_shuffles_rows_once(spark, sf_small, tmp_path, monkeypatch):
    frame, hints = type(spark.range(1)), []
    monkeypatch.setattr(frame, "hint", lambda df, *given, hint=frame.hint: hints.append(given) or hint(df, *given))
    sales, population = curate.tables.ticket_sales(spark, sf_small), curate.tables.zip_population(spark, sf_small)
    written = curate.publish(spark, sales, population, str(tmp_path / "curated"))
    assert not hints and written.exceptAll(curate.curate(sales, population)).isEmpty() and written.count() == curate.curate(sales, population).count()
    plan = curate.prepare(sales, population, together="fiscal_year")._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange " in line and "_row_a" in line]
    assert len(moves) == 1 and "rangepartitioning(fiscal_year" in moves[0]


def test_only_drifting_names_are_looked_up(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (2, "c"), (3, "d"), (4, None), (None, "e")]
    table = spark.createDataFrame(rows, "k int, n string")
    winners = canonical_names(table, "k", "n")
    got = apply_canonical(table, winners, "k", "n", drifting_only=True).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(1, "a")] * 3 + [(2, None)] * 3 + [(3, "d"), (4, None), (None, None)]))


def test_repeats_go_from_sorted_rows_without_a_hash_table(spark):
    rows = [(2020, "a", 1), (2020, "a", 1), (2020, "a", 2), (None, "a", 1), (None, "a", 1), (2021, None, None), (2021, None, None), (2021, None, 1)]
    table = spark.createDataFrame(rows, "year int, name string, dropped int").repartition(3)
    kept = distinct_rows(table, ["name", "year"], "year")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr((name, year)) for year, name, _ in set(rows))
    assert "HashAggregate" not in kept._jdf.queryExecution().executedPlan().toString()


def test_curation_stages_rows_before_deriving_columns(spark, sf_small, tmp_path):
    sales, population = curate.tables.ticket_sales(spark, sf_small), curate.tables.zip_population(spark, sf_small)
    curate.curate(sales, population, stage_path=str(tmp_path / "stage"))
    staged = spark.read.parquet(str(tmp_path / "stage")).columns
    assert set(staged) == set(sales.columns) - set(curate.CURATION_DROPPED) | {"population"}
