"""Streaming ingestion and running totals: same answer as batch, across a stop and restart."""

import tempfile

import pytest

from pyspark.sql import functions as F

from lottomart.plans import curate
from lottomart.sources import tables
from lottomart.streaming import ingest, monthly


def arrivals(spark, data_dir, folder, parts=4):
    """Split ticket_sales into arrival folders of several files, load times mixed in every one."""
    sales = tables.ticket_sales(spark, data_dir)
    part = F.pmod(F.hash("retailer_license_number", "loaded_at"), F.lit(parts))
    paths = []
    for i in range(parts):
        p = f"{folder}/arrival-{i}"
        sales.where(part == i).repartition(3).write.parquet(p)
        paths.append(p)
    return paths


def feed(spark, paths, inbox):
    for p in paths:
        spark.read.parquet(p).write.mode("append").parquet(inbox)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ingest_matches_batch_after_restart(spark, request, which):
    data_dir = request.getfixturevalue(which)
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = arrivals(spark, data_dir, f"{root}/staged")
    population = tables.zip_population(spark, data_dir)
    for run in (paths[:2], paths[2:]):
        feed(spark, run, f"{root}/inbox")
        q = ingest.start_ingest(ingest.read_extract_stream(spark, f"{root}/inbox", 1), population,
                                f"{root}/out", f"{root}/cp")
        q.awaitTermination()
    # A third run with nothing new must not add rows.
    ingest.start_ingest(ingest.read_extract_stream(spark, f"{root}/inbox", 1), population,
                        f"{root}/out", f"{root}/cp").awaitTermination()
    got = ingest.read_ingested(spark, f"{root}/out")
    expected = curate.prepare(tables.ticket_sales(spark, data_dir), population).select(*ingest.STREAM_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_totals_match_batch(spark, sf_small):
    root = tempfile.mkdtemp(prefix="monthly-")
    paths = arrivals(spark, sf_small, f"{root}/staged")
    for run in (paths[:1], paths[1:]):
        feed(spark, run, f"{root}/inbox")
        for q in monthly.start_monthly_sales(ingest.read_extract_stream(spark, f"{root}/inbox", 1),
                                             f"{root}/result", f"{root}/late", f"{root}/cp",
                                             closed_path=f"{root}/closed"):
            q.awaitTermination()
    got = monthly.read_monthly_sales(spark, f"{root}/result")
    parsed = monthly.parsed_rows(tables.ticket_sales(spark, sf_small).distinct())
    expected = monthly.monthly_totals(parsed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    late = spark.read.parquet(f"{root}/late")
    assert late.count() == parsed.where(~F.col("counted")).count() > 0
    closed = spark.read.parquet(f"{root}/closed")
    latest = parsed.agg(F.max(F.unix_seconds("loaded_at"))).first()[0]
    closing = parsed.where(F.col("counted")).groupBy("region", "month").agg(F.max("closes_at").alias("c"))
    want = expected.join(closing, ["region", "month"]).where(F.col("c") < latest).drop("c")
    assert 0 < closed.count() <= got.count()
    assert closed.exceptAll(want).count() == 0 and want.exceptAll(closed).count() == 0


def test_rows_a_microsecond_apart_both_stay(spark, sf_small, tmp_path):
    """Made-up loads of one row: a repeat in a later file, and one received a microsecond later."""
    row = tables.ticket_sales(spark, sf_small).limit(1)
    loads = [row, row, row.withColumn("loaded_at", F.timestamp_micros(F.unix_micros("loaded_at") + 1))]
    for i, load in enumerate(loads):
        load.write.mode("append").parquet(str(tmp_path / "inbox"))
        paths = [str(tmp_path / name) for name in ("out", "checkpoint")]
        ingest.start_ingest(ingest.read_extract_stream(spark, str(tmp_path / "inbox"), 1), tables.zip_population(spark, sf_small), *paths).awaitTermination()
        assert ingest.read_ingested(spark, paths[0]).select("loaded_at").distinct().count() == (1 if i < 2 else 2)
    assert spark.read.parquet(str(tmp_path / "out")).select("row_digest").distinct().count() == 2


def test_a_batch_run_again_adds_nothing(spark, sf_small):
    rows = ingest.with_digest(tables.ticket_sales(spark, sf_small))
    assert rows.count() == tables.ticket_sales(spark, sf_small).distinct().count()
    assert ingest.unseen(rows, rows.select("row_digest", "loaded_at")).count() == 0
    assert ingest.unseen(rows, rows.limit(100).select("row_digest", "loaded_at")).count() == rows.count() - 100


def test_ingested_batches_leave_few_files(spark, sf_small, tmp_path):
    tables.ticket_sales(spark, sf_small).write.parquet(str(tmp_path / "inbox"))
    ingest.start_ingest(ingest.read_extract_stream(spark, str(tmp_path / "inbox")), tables.zip_population(spark, sf_small),
                        str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert len([*tmp_path.glob("out/*/*.parquet")]) == len([*tmp_path.glob("out/fiscal_year=*")]) > 1


def test_running_totals_leave_few_files(spark, sf_small, tmp_path):
    tables.ticket_sales(spark, sf_small).write.parquet(str(tmp_path / "inbox"))
    for query in monthly.start_monthly_sales(ingest.read_extract_stream(spark, str(tmp_path / "inbox")), *(str(tmp_path / name) for name in ("result", "late", "checkpoint"))):
        query.awaitTermination()
    assert [len([*tmp_path.glob(f"{name}/*.parquet")]) for name in ("result", "late/*", "checkpoint/rows/*", "checkpoint/totals/*")] == [1] * 4
