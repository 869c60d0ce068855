"""Jobs run again: new files count, stored years stay, catalog entries follow their path."""

import pytest
from pyspark.errors import AnalysisException

from pyspark.sql import functions as F

from lottomart.plans import baskets, current, quality
from lottomart.sources import files, tables


def test_upsert_refuses_a_damaged_table(spark, sf_small, tmp_path):
    sales = tables.ticket_sales(spark, sf_small)
    path = str(tmp_path / "current")
    current.upsert_extract(spark, sales, path, str(tmp_path / "stage"))
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(path).drop("ticket_price").write.partitionBy("fiscal_year").parquet(damaged)
    before = spark.read.parquet(damaged).count()
    with pytest.raises(AnalysisException):
        current.upsert_extract(spark, sales.limit(5), damaged, str(tmp_path / "stage2"))
    assert spark.read.parquet(damaged).count() == before


def test_registering_again_follows_path_and_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "x int, fiscal_year int")
    for name, data in (("a", rows), ("b", rows.where("fiscal_year = 2021"))):
        files.write_partitioned(data, str(tmp_path / name))
        assert files.register_table(spark, "years_again", str(tmp_path / name)).count() == data.count()
    files.write_partitioned(rows.where("fiscal_year = 2020"), str(tmp_path / "b"))
    assert [r[0] for r in files.register_table(spark, "years_again", str(tmp_path / "b")).select("x").collect()] == [1]
    assert spark.sql("SHOW PARTITIONS years_again").count() == 1


def test_itemsets_see_new_files(spark, sf_small, tmp_path):
    sales = tables.ticket_sales(spark, sf_small)
    folder = str(tmp_path / "ticket_sales.parquet")
    most = []
    for part in (0, 1):
        sales.where(F.pmod(F.hash("retailer_license_number"), F.lit(2)) == part).write.mode("append").parquet(folder)
        most.append(baskets.frequent_game_itemsets(spark, str(tmp_path)).agg(F.max("baskets")).first()[0])
    assert most[1] > most[0]


def test_quarantine_can_be_rerun(spark, sf_small, tmp_path):
    sales, path = tables.ticket_sales(spark, sf_small), str(tmp_path / "quarantine")
    quality.quarantine(sales, path)
    once = spark.read.parquet(path).count()
    quality.quarantine(sales, path)
    assert spark.read.parquet(path).count() == once > 0


def test_a_failed_overwrite_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "sales")
    files.write_partitioned(spark.createDataFrame([(1, 2020), (2, 2021)], "x int, fiscal_year int"), path)
    broken = spark.createDataFrame([(1, 2022), (0, 2022)], "x int, fiscal_year int").withColumn("x", F.when(F.col("x") > 0, 1).otherwise(F.raise_error(F.lit("made to fail")).cast("int")))
    with pytest.raises(Exception, match="made to fail"):
        files.write_partitioned(broken, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, 2020), (2, 2021)]


def test_a_table_stays_registered_while_it_moves(spark, tmp_path, monkeypatch):
    """Also with a missing year and partition values that need quoting."""
    rows = spark.createDataFrame([(1, None, "it's"), (2, 2021, "b c"), (3, 2022, "b c")], "x int, fiscal_year int, region string")
    for name, data in (("a", rows), ("b", rows.where("x < 3").withColumn("x", F.col("x") + 10))):
        files.write_partitioned(data, str(tmp_path / name), ["fiscal_year", "region"])
    files.register_table(spark, "moving", str(tmp_path / "a"))
    run = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, **more: [run(self, query, **more), self.table("moving")][0])
    assert sorted(r.x for r in files.register_table(spark, "moving", str(tmp_path / "b")).collect()) == [11, 12]
    assert spark.sql("SHOW PARTITIONS moving").count() == 2
