"""Curation semantics on hand-made rows, and the file/catalog round trips."""

import os

import pytest
import tempfile

from pyspark.sql import functions as F

from lottomart.plans import curate
from lottomart.plans.curate import CURATED_COLUMNS
from lottomart.sources import files
from rows import population, sales


def curated(spark, sales_df, pop_df):
    return curate.curate(sales_df, pop_df).collect()


def test_columns_and_types(spark):
    out = curate.curate(sales(spark, {}), population(spark, ("75001", "10")))
    assert out.columns == CURATED_COLUMNS
    types = dict(out.dtypes)
    assert types["ticket_price"] == "decimal(10,2)" and types["net_ticket_sales_amount"] == "decimal(20,2)"
    assert types["number_of_ticket_sold"] == "decimal(33,13)" and types["population"] == "bigint"


def test_self_owned_and_owner_name_vote(spark):
    rows = curated(spark, sales(
        spark,
        {"retailer_license_number": 7, "owning_entity_retailer_number": 7},
        {"retailer_license_number": 1, "owning_entity_retailer_number": 9, "owning_entity_retailer_name": "Acme"},
        {"retailer_license_number": 2, "owning_entity_retailer_number": 9, "owning_entity_retailer_name": "Acme"},
        {"retailer_license_number": 3, "owning_entity_retailer_number": 9, "owning_entity_retailer_name": "ACME"},
    ), population(spark, ("75001", "10")))
    by_lic = {r.retailer_license_number: r for r in rows}
    assert by_lic[7].retailer_group == "Self-Owned Retailer"
    assert {by_lic[i].owning_entity_retailer_name for i in (1, 2, 3)} == {"Acme"}
    assert by_lic[3].retailer_group == "ACME"


def test_missing_zip_matches_missing_population_key(spark):
    rows = curated(spark, sales(spark, {"retailer_location_zip_code": None}),
                   population(spark, ("", "50"), ("75001", "10")))
    assert [(r.retailer_location_zip_code, r.population) for r in rows] == [("UNKNOWN", 50)]


def test_repeated_population_key_repeats_the_sale(spark):
    two = curated(spark, sales(spark, {}), population(spark, ("75001", "10"), ("75001", "20")))
    same = curated(spark, sales(spark, {}), population(spark, ("75001", "10"), ("75001", "10")))
    none = curated(spark, sales(spark, {"retailer_location_zip_code": "99999"}), population(spark, ("75001", "10")))
    assert sorted(r.population for r in two) == [10, 20]
    assert [r.population for r in same] == [10]
    assert [r.population for r in none] == [None]


def test_name_votes(spark):
    pop = population(spark, ("75001", "10"))
    kiosk = curated(spark, sales(spark, {"retailer_license_number": None, "retailer_location_name": "Kiosk"}), pop)
    assert kiosk[0].retailer_location_name is None
    null_wins = curated(spark, sales(spark, {"retailer_location_name": None, "net_ticket_sales_amount": "1.00"},
                                     {"retailer_location_name": None, "net_ticket_sales_amount": "2.00"},
                                     {"retailer_location_name": "Shop", "net_ticket_sales_amount": "3.00"}), pop)
    assert [r.retailer_location_name for r in null_wins] == [None, None, None]
    tie = curated(spark, sales(spark, {"retailer_location_name": "B", "net_ticket_sales_amount": "1.00"},
                               {"retailer_location_name": "A", "net_ticket_sales_amount": "2.00"}), pop)
    assert [r.retailer_location_name for r in tie] == ["A", "A"]


def test_duplicates_removed_before_the_column_drop(spark):
    rows = curated(spark, sales(spark, {}, {}, {"calendar_month_name_and_number": "Sep (9)"}),
                   population(spark, ("75001", "10")))
    assert len(rows) == 2 and rows[0] == rows[1]


def test_refund_row(spark):
    (row,) = curated(spark, sales(spark, {"net_ticket_sales_amount": "-20", "ticket_price": "5"}),
                     population(spark, ("75001", "10")))
    assert row.number_of_ticket_sold == 4 and row.is_negative_sale == 1 and row.ticket_price_str == "5.00"


def test_run_writes_partitions_and_registers(spark, sf_small):
    out = tempfile.mkdtemp(prefix="curated-")
    table = "curated_sales_test"
    first = curate.run(spark, f"{sf_small}/ticket_sales.parquet", f"{sf_small}/zip_population.parquet",
                       f"{out}/t", table=table)
    n = first.count()
    again = curate.run(spark, f"{sf_small}/ticket_sales.parquet", f"{sf_small}/zip_population.parquet",
                       f"{out}/t", table=table)
    assert again.count() == n == curate.curate_sales(spark, sf_small).count()
    assert set(os.listdir(f"{out}/t")) >= {"fiscal_year=2017", "fiscal_year=2024"}
    plan = spark.table(table).where(F.col("fiscal_year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan


def test_static_and_dynamic_overwrite(spark):
    out = tempfile.mkdtemp(prefix="years-") + "/t"
    both = spark.createDataFrame([(1, 2020), (2, 2021)], "v int, fiscal_year int")
    only_2020 = spark.createDataFrame([(3, 2020)], "v int, fiscal_year int")
    files.write_partitioned(both, out)
    files.write_partitioned(only_2020, out)
    assert sorted(r.fiscal_year for r in spark.read.parquet(out).collect()) == [2020]
    files.write_partitioned(both, out)
    files.write_partitioned(only_2020, out, dynamic=True)
    assert sorted((r.v, r.fiscal_year) for r in spark.read.parquet(out).collect()) == [(2, 2021), (3, 2020)]


def test_refresh_replaces_only_new_years(spark, sf_small):
    table = tempfile.mkdtemp(prefix="refresh-") + "/t"
    from lottomart.sources import tables
    s = tables.ticket_sales(spark, sf_small)
    p = tables.zip_population(spark, sf_small)
    old = s.where(F.col("calendar_year") < 2020)
    new = s.where(F.col("calendar_year") >= 2023)
    files.write_partitioned(curate.curate(old, p), table)
    result = curate.refresh_partitions(spark, new, p, table)
    new_years = {r[0] for r in curate.curate(new, p).select("fiscal_year").distinct().collect()}
    years = [y for y in new_years if y is not None]
    replaced = F.col("fiscal_year").isin(years) | (F.col("fiscal_year").isNull() & F.lit(None in new_years))
    expected = curate.curate(old, p).where(~F.coalesce(replaced, F.lit(False))).unionByName(curate.curate(new, p))
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0
    before = sorted(map(tuple, result.collect()), key=repr)
    again = curate.refresh_partitions(spark, new, p, table)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_csv_extract_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up extract with raw-style headers.
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("Retailer Location Zip Code,Retailer License Number,Net Ticket Sales Amount\n07501,12,1.50\n,13,$5\n")
    from pyspark.sql import types as T
    df = files.read_csv_extract(spark, folder, {"retailer_license_number": T.LongType()})
    assert df.columns == ["retailer_location_zip_code", "retailer_license_number", "net_ticket_sales_amount"]
    assert [tuple(r) for r in df.orderBy("retailer_license_number").collect()] == [("07501", 12, "1.50"), (None, 13, "$5")]
    with open(f"{folder}/b.csv", "w") as fh:
        fh.write("Retailer License Number,Retailer Location Zip Code,Net Ticket Sales Amount\n14,75001,2.00\n")
    import pytest
    with pytest.raises(Exception):
        files.read_csv_extract(spark, folder).collect()


def test_population_uniqueness_check(spark):
    import pytest
    from lottomart.operators.joins import enrich
    fact = spark.createDataFrame([("75001", 1)], "zip string, v int")
    dim = spark.createDataFrame([("75001", 10), ("75001", 20)], "zip string, population int")
    assert enrich(fact, dim, "zip").count() == 2
    with pytest.raises(ValueError):
        enrich(fact, dim, "zip", require_unique=True)


def test_stacking_extracts_by_name(spark):
    from lottomart.sources.tables import stack_extracts
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("y", 2, 3.0)], "name string, id int, extra double")
    rows = sorted(tuple(r) for r in stack_extracts([a, b]).collect())
    assert rows == [(1, "x", None), (2, "y", 3.0)]


def test_cli_report(spark, sf_small):
    from lottomart import cli
    out = tempfile.mkdtemp(prefix="cli-") + "/r"
    cli.main(["report", "trends.sales_by_fiscal_year", "--data", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == 8


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows_under_both_ansi_settings(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = curated(spark, sales(
            spark,
            {"net_ticket_sales_amount": "$1,200.50", "month_ending_date": "1/31/2021", "ticket_price": "0"},
            {"net_ticket_sales_amount": "1.005", "month_ending_date": "02/30/2021", "ticket_price": "abc"},
            {"net_ticket_sales_amount": "12.7", "month_ending_date": "01/31/2021", "ticket_price": "3",
             "retailer_location_county": "HARRIS COUNTY"},
        ), population(spark, ("75001", "1,000")))
        by_net = {str(r.net_ticket_sales_amount): r for r in rows}
        assert set(by_net) == {"None", "1.01", "12.70"}
        assert by_net["None"].number_of_ticket_sold == 0 and by_net["None"].month_ending_date is None
        assert by_net["1.01"].ticket_price is None and by_net["1.01"].month_ending_date is None
        assert by_net["12.70"].region == "Unknown" and by_net["12.70"].population is None
        assert str(by_net["12.70"].number_of_ticket_sold) == "4.2333333333333"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_csv_header_spellings_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="csv-drop-")
    # Made-up extract carrying the two label headers whose normalised names contain '+' and '/'.
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("Retailer Location Zip Code,Retailer Location Zip Code +4,Owning Entity/Chain Head Number and Name\n"
                 "75001,1234,9 - Acme\n")
    df = files.read_csv_extract(spark, folder)
    assert df.columns == ["retailer_location_zip_code", "retailer_location_zip_code_+4",
                          "owning_entity/chain_head_number_and_name"]
    from lottomart.sources.schemas import CURATION_DROPPED
    assert df.drop(*CURATION_DROPPED).columns == ["retailer_location_zip_code"]


def test_refresh_updates_catalog_partitions(spark, sf_small):
    from lottomart.sources import tables
    path = tempfile.mkdtemp(prefix="refresh-catalog-") + "/t"
    s = tables.ticket_sales(spark, sf_small)
    p = tables.zip_population(spark, sf_small)
    table = "refreshed_sales_test"
    files.write_partitioned(curate.curate(s.where(F.col("calendar_year") < 2019), p), path)
    files.register_table(spark, table, path)
    before = {r[0] for r in spark.table(table).select("fiscal_year").distinct().collect()}
    curate.refresh_partitions(spark, s.where(F.col("calendar_year") >= 2023), p, path, table=table)
    after = {r[0] for r in spark.table(table).select("fiscal_year").distinct().collect()}
    assert {2023, 2024} <= after and (before - {None}) <= after
    assert spark.table(table).count() == spark.read.parquet(path).count()


def test_cli_explain(spark, sf_small, capsys):
    from lottomart import cli
    cli.main(["explain", "trends.sales_by_month", "--data", sf_small])
    assert "Physical Plan" in capsys.readouterr().out


def test_run_from_csv_extracts_matches_parquet(spark, sf_small):
    root = tempfile.mkdtemp(prefix="csv-run-")
    from lottomart.sources import tables

    def title(name):
        return " ".join(w.capitalize() for w in name.split("_"))

    # CSV copies of the test tables with headers written the way raw extracts spell them.
    sales = tables.ticket_sales(spark, sf_small)
    sales = sales.withColumn("loaded_at", F.date_format("loaded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    keep_spaces = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    sales.toDF(*[title(c) for c in sales.columns]).write.options(**keep_spaces).csv(f"{root}/sales")
    pop = tables.zip_population(spark, sf_small)
    pop.toDF(*[title(c) for c in pop.columns]).write.options(**keep_spaces).csv(f"{root}/pop")
    from_csv = curate.run(spark, f"{root}/sales", f"{root}/pop", f"{root}/out-csv", input_format="csv")
    from_parquet = curate.run(spark, f"{sf_small}/ticket_sales.parquet", f"{sf_small}/zip_population.parquet",
                              f"{root}/out-parquet")
    assert from_csv.count() == from_parquet.count() > 0
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0

