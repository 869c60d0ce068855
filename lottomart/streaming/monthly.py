"""Running monthly sales per region from the arriving extract stream.

A row counts toward its month only if it arrived at most ``lateness_days``
after the month ended (midnight UTC starting the next month); later rows go
to a side table. A month is closed once a load later than its window has
been seen; closed months can be published separately. The rule is decided per
row, so results do not depend on batching. Each batch stores the digests and the
totals of its new rows under its own number, so running it again replaces them;
the small result table adds up the totals of all batches. Exact repeats are
found as in the ingestion job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lottomart.functions import parsing as P
from lottomart.functions.regions import county_region
from lottomart.sources.files import read_if_stored
from lottomart.streaming.ingest import tasks_for, unseen, with_digest

DAY = 86400


def parsed_rows(rows: DataFrame, lateness_days: int = 60) -> DataFrame:
    """Distinct rows with region, month, parsed net amount, the month's close and whether they count."""
    month = P.month_start("calendar_year", "calendar_month")
    closes = F.unix_date(F.add_months(month, 1)).cast("bigint") * DAY + lateness_days * DAY
    return rows.select(
        "*", county_region("retailer_location_county").alias("region"), month.alias("month"),
        P.parse_amount("net_ticket_sales_amount").alias("net_amount"),
        closes.alias("closes_at"),
        (F.unix_micros("loaded_at") <= closes * 1_000_000).alias("counted"))


def monthly_totals(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("counted")).groupBy("region", "month")
            .agg(F.sum("net_amount").alias("net_sales"), F.count(F.lit(1)).alias("rows")))


def _running_totals(parsed: DataFrame) -> DataFrame:
    """Totals of counted rows plus each month's close time and the latest load seen.

    Late rows take part only in ``_seen``: they show how far the feed has
    advanced even though they do not count.
    """
    counted = F.col("counted")
    return (parsed.groupBy("region", "month")
            .agg(F.sum(F.when(counted, F.col("net_amount"))).alias("net_sales"),
                 F.count_if(counted).alias("rows"),
                 F.max("closes_at").alias("closes_at"), F.max(F.unix_seconds("loaded_at")).alias("_seen")))


def closed_months(totals: DataFrame) -> DataFrame:
    """Months whose lateness window ended before the latest load seen: their totals are final."""
    seen = totals.agg(F.max("_seen").alias("_latest"))
    return (totals.join(F.broadcast(seen), how="inner")
            .where((F.col("rows") > 0) & (F.col("closes_at") < F.col("_latest")))
            .select("region", "month", "net_sales", "rows"))


def start_monthly_sales(rows: DataFrame, result_path: str, late_path: str, checkpoint: str,
                        lateness_days: int = 60, available_now: bool = True,
                        closed_path: str | None = None) -> list[StreamingQuery]:
    """Start the running totals and the late-row side table; returns the queries.

    Each batch rewrites the running totals at ``result_path`` and, with
    ``closed_path``, the totals of the months already closed (they no longer
    change, so rewriting them is idempotent).
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch={batch_id}"
        stored = read_if_stored(spark, f"{checkpoint}/rows")
        new = unseen(with_digest(batch), None if stored is None else stored.where(F.col("batch") < batch_id)).persist()
        few = new.coalesce(tasks_for(new))
        few.select("row_digest", "loaded_at").write.mode("overwrite").parquet(f"{checkpoint}/rows/{own}")
        parsed = parsed_rows(few.drop("row_digest"), lateness_days)
        parsed.where(~F.col("counted")).drop("counted", "closes_at").write.mode("overwrite").parquet(f"{late_path}/{own}")
        _running_totals(parsed).coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/totals/{own}")
        new.unpersist()
        totals = (spark.read.parquet(f"{checkpoint}/totals").groupBy("region", "month")
                  .agg(F.sum("net_sales").cast("decimal(30,2)").alias("net_sales"), F.sum("rows").alias("rows"), F.max("closes_at").alias("closes_at"), F.max("_seen").alias("_seen")))
        totals.where(F.col("rows") > 0).select("region", "month", "net_sales", "rows").coalesce(1).write.mode("overwrite").parquet(result_path)
        if closed_path:
            closed_months(totals).coalesce(1).write.mode("overwrite").parquet(closed_path)

    writer = rows.writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [writer.start()]


def read_monthly_sales(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("region", "month", "net_sales", "rows")
