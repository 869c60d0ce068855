"""Current sales: every extract row parsed, with later revisions replacing earlier ones.

A sales fact is identified by licence, month, game category and parsed
ticket price. Within a fact only the rows with its latest ``loaded_at`` are
kept; rows then equal in every output column appear once. Rows missing a
part of the key are never merged, only deduplicated. Most analytics read
this table.

Scale notes: one shuffle on the natural key (high cardinality, no hot key)
feeds a window that finds each key's latest load. Its sort also brings equal
rows together, told by two hashes of all columns, so repeats go in the same pass.
No table of whole rows is held in memory, and only the columns that a report
reads are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.functions import parsing as P
from lottomart.functions.regions import county_region
from lottomart.functions.retail import retailer_type, unit_count
from lottomart.operators.repeats import row_identity
from lottomart.plans.sql_base import with_current
from lottomart.sources import tables
from lottomart.sources.files import read_if_stored, write_partitioned

NATURAL_KEY = ["retailer_license_number", "month", "game_category", "ticket_price"]

# Session setting: folder of a maintained current-sales table that reports read instead of the raw extracts.
STORED_CURRENT = "spark.lottomart.currentSales"

CURRENT_COLUMNS = [
    "month", "fiscal_year", "retailer_license_number", "owning_entity_retailer_number",
    "retailer_type", "region", "retailer_location_county", "retailer_location_zip_code",
    "game_category", "ticket_price", "gross_ticket_sales_amount", "ticket_returns_amount",
    "net_ticket_sales_amount", "number_of_ticket_sold", "loaded_at",
]


def parse_rows(sales: DataFrame, mapping=None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per-row parse of raw extract rows into the current-sales columns, plus ``extra`` ones by name."""
    net = P.parse_amount("net_ticket_sales_amount")
    price = P.parse_price("ticket_price")
    return sales.select(
        (F.col("_month") if "_month" in sales.columns
         else P.month_start("calendar_year", "calendar_month")).alias("month"),
        P.fiscal_year_of("calendar_year", "calendar_month").alias("fiscal_year"),
        "retailer_license_number",
        "owning_entity_retailer_number",
        retailer_type("retailer_license_number", "owning_entity_retailer_number").alias("retailer_type"),
        county_region("retailer_location_county", mapping).alias("region"),
        "retailer_location_county",
        "retailer_location_zip_code",
        "game_category",
        price.alias("ticket_price"),
        P.parse_amount("gross_ticket_sales_amount").alias("gross_ticket_sales_amount"),
        P.parse_amount("ticket_returns_amount").alias("ticket_returns_amount"),
        net.alias("net_ticket_sales_amount"),
        unit_count(net, price).alias("number_of_ticket_sold"),
        "loaded_at",
        *[value.alias(name) for name, value in (extra or {}).items()],
    )


def merge_revisions(parsed: DataFrame) -> DataFrame:
    """Keep each natural key's latest load, then drop exact repeats."""
    newest_first = Window.partitionBy(*NATURAL_KEY).orderBy(F.col("loaded_at").desc(), "_row_a", "_row_b")
    repeat = F.lit(True)
    for part in ("_row_a", "_row_b"):
        repeat = repeat & F.coalesce(F.lag(part).over(newest_first) == F.col(part), F.lit(False))
    incomplete = F.lit(False)
    for k in NATURAL_KEY:
        incomplete = incomplete | F.col(k).isNull()
    return (parsed.select("*", *row_identity(parsed.columns))
            .withColumns({"_latest": F.first("loaded_at").over(newest_first), "_repeat": repeat})
            .where((incomplete | (F.col("loaded_at") == F.col("_latest"))) & ~F.col("_repeat"))
            .select(*parsed.columns))


def current_sales_of(sales: DataFrame, mapping=None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Current sales from raw extract rows, with ``extra`` columns parsed from them as well.

    Rows are hash-partitioned on (licence, month, game) straight after the
    scan. That is the one shuffle the revision window needs anyway (a subset
    of its key, and of the columns of the duplicate removal that follows),
    but it lets the text parsing run after the shuffle, in parallel over
    all partitions, instead of in the scan tasks.
    """
    keyed = sales.withColumn("_month", P.month_start("calendar_year", "calendar_month"))
    spread = keyed.repartition("retailer_license_number", "_month", "game_category")
    parsed = parse_rows(spread, mapping, extra)
    return merge_revisions(parsed).select(*CURRENT_COLUMNS, *(extra or {}))


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales for the reports.

    Read from the maintained table that the session setting STORED_CURRENT
    names, or else computed from the raw ``ticket_sales`` table.
    """
    stored = spark.conf.get(STORED_CURRENT, None)
    if stored:
        return read_current(spark, stored)
    return current_sales_of(tables.ticket_sales(spark, data_dir))


def upsert_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sales table (all extracts merged by natural key)."""
    return current_sales_of(tables.ticket_sales(spark, data_dir))


def merge_into_current(current: DataFrame, extract: DataFrame, mapping=None) -> DataFrame:
    """Merge a new raw extract into a stored current-sales table.

    The stored table and the parsed extract are stacked and the revision
    rule applied again: a later ``loaded_at`` for a key replaces the stored
    rows, an earlier one is ignored, an equal one adds only new distinct rows.
    The result is what ``current_sales_of`` gives over all extracts.
    """
    stacked = current.select(*CURRENT_COLUMNS).unionByName(parse_rows(extract, mapping))
    return merge_revisions(stacked).select(*CURRENT_COLUMNS)


def save_current(current: DataFrame, path: str) -> None:
    """Write the current table partitioned by fiscal year (full replacement)."""
    write_partitioned(current, path, "fiscal_year", mode="overwrite")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """A stored current-sales table, columns in published order."""
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


def upsert_extract(spark: SparkSession, extract: DataFrame, table_path: str, stage_path: str,
                   mapping=None) -> DataFrame:
    """Merge a raw extract into the stored current table, rewriting only the years it touches.

    A fact's month fixes its fiscal year, so a revision always lands in the
    partition of the row it replaces. Only those fiscal-year partitions are
    read (partition pruning), merged with the extract, staged in
    ``stage_path`` and written back with dynamic partition overwrite; every
    other year is left as it is. The first call creates the table.
    """
    parsed = parse_rows(extract, mapping)
    years = [r[0] for r in parsed.select("fiscal_year").distinct().collect()]
    stored = read_if_stored(spark, table_path)
    if stored is not None:
        stored = stored.select(*CURRENT_COLUMNS)
        known = [y for y in years if y is not None]
        touched = F.col("fiscal_year").isin(known)
        if None in years:
            touched = touched | F.col("fiscal_year").isNull()
        parsed = stored.where(touched).unionByName(parsed.select(*CURRENT_COLUMNS))
    merged = merge_revisions(parsed).select(*CURRENT_COLUMNS)
    merged.write.mode("errorifexists").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    write_partitioned(staged, table_path, "fiscal_year", mode="overwrite", dynamic=True)
    return read_current(spark, table_path)


# Reference SQL (DuckDB): the current sales table over the raw tables.
UPSERT_CURRENT_SALES_SQL = with_current("SELECT * FROM current_sales")
