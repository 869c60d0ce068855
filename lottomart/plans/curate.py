"""Curation of raw sales extracts into the curated sales table.

Steps, in this order (the order is part of the meaning):

1. The ZIP key of sales and population becomes text; NULL or empty becomes
   ``UNKNOWN`` on both sides, so missing keys match each other.
2. Rows equal in every column are removed.
3. Population (plain digits only) is left-joined on ZIP. A ZIP with several
   populations repeats the sale.
4. Amounts, price and month-end date are parsed leniently (bad text is NULL).
5. Derived columns: retailer group, region, absolute amounts, ticket counts,
   negative-sale flag, price text. Eight label columns are dropped.
6. Store names are replaced by each licence's most frequent spelling and
   owner names by each owner number's most frequent spelling.

Scale notes: the population dimension is broadcast only after its row count
is checked. Duplicate removal is the one full shuffle of the fact table.
The distinct rows are staged once as Parquet in the shared checkpoint folder,
before any column is derived, so the two name votes read two narrow columns each and the
repairs are broadcast joins of one-row-per-key tables, never a shuffle or
window of the fact table by owner (one chain may hold a large share of rows).
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.functions import parsing as P
from lottomart.functions.regions import county_region
from lottomart.functions.retail import (negative_flag, price_label, retailer_group,
                                        unit_count)
from lottomart.operators.canonical import apply_canonical, canonical_names, name_variants
from lottomart.operators.joins import enrich
from lottomart.operators.repeats import distinct_rows
from lottomart.sources import tables
from lottomart.sources.files import normalize_names, read_csv_extract, register_table, write_partitioned
from lottomart.sources.schemas import CURATION_DROPPED, TICKET_SALES, ZIP_POPULATION
from lottomart.plans.sql_base import CURATED_CTE, DEDUPED_SALES_CTE
from lottomart.sources.workspace import materialize, scratch_folder

ZIP = "retailer_location_zip_code"
LICENCE = "retailer_license_number"
OWNER = "owning_entity_retailer_number"
STORE_NAME = "retailer_location_name"
OWNER_NAME = "owning_entity_retailer_name"
AMOUNTS = ("gross_ticket_sales_amount", "promotional_tickets_amount", "cancelled_tickets_amount",
           "ticket_returns_amount", "net_ticket_sales_amount")

CURATED_COLUMNS = [
    "retailer_location_zip_code", "fiscal_year", "fiscal_month", "month_ending_date",
    "retailer_license_number", "retailer_location_address_1", "retailer_location_city",
    "retailer_location_county", "owning_entity_retailer_number", "game_category", "ticket_price",
    "gross_ticket_sales_amount", "promotional_tickets_amount", "cancelled_tickets_amount",
    "ticket_returns_amount", "net_ticket_sales_amount", "loaded_at", "population",
    "retailer_group", "region", "cancelled_tickets_amount_positive",
    "ticket_returns_amount_positive", "number_of_ticket_returned", "number_of_ticket_sold",
    "is_negative_sale", "ticket_price_str", "promotional_tickets_amount_positive",
    "retailer_location_name", "owning_entity_retailer_name",
]


def clean_population(population: DataFrame) -> DataFrame:
    """Population dimension keyed like the sales: sentinel ZIP, digits-only population."""
    return population.select(P.normalize_key(ZIP).alias(ZIP),
                             P.parse_count("population").alias("population"))


def join_population(sales: DataFrame, population: DataFrame, require_unique: bool = False, kept: list[str] | None = None,
                    together: str | None = None) -> DataFrame:
    """Distinct sales with the normalised ZIP first and the population last (left join).

    Repeats are removed on both sides before the join, which gives the same
    rows as removing them after it but never shuffles rows that a repeated ZIP
    multiplied. ``require_unique`` rejects a population extract with a
    repeated ZIP instead of letting it repeat sales rows. Rows are distinct in
    all columns, of which those in ``kept`` (all unless given) are returned;
    ``together`` is as in distinct_rows.
    """
    dimension = clean_population(population)
    keyed = sales.withColumn(ZIP, P.normalize_key(ZIP))
    return enrich(keyed.distinct() if kept is None else distinct_rows(keyed, [ZIP, *(c for c in kept if c != ZIP)], together),
                  dimension if require_unique else dimension.distinct(), ZIP, require_unique=require_unique)


def type_and_derive(df: DataFrame, mapping=None) -> DataFrame:
    """Steps 4 and 5 on deduplicated rows."""
    typed = df.withColumns({
        **{a: P.parse_amount(a) for a in AMOUNTS},
        "ticket_price": P.parse_price("ticket_price"),
        "month_ending_date": P.parse_month_end("month_ending_date"),
    })
    derived = typed.withColumns({
        "retailer_group": retailer_group(LICENCE, OWNER, OWNER_NAME),
        "region": county_region("retailer_location_county", mapping),
    }).drop(*CURATION_DROPPED)
    return derived.withColumns({
        "cancelled_tickets_amount_positive": F.abs("cancelled_tickets_amount"),
        "ticket_returns_amount_positive": F.abs("ticket_returns_amount"),
        "number_of_ticket_returned": unit_count("ticket_returns_amount", "ticket_price"),
        "number_of_ticket_sold": unit_count("net_ticket_sales_amount", "ticket_price"),
        "is_negative_sale": negative_flag("net_ticket_sales_amount"),
        "ticket_price_str": price_label("ticket_price"),
        "promotional_tickets_amount_positive": F.abs("promotional_tickets_amount"),
    })


def distinct_sales(sales: DataFrame, population: DataFrame, require_unique_population: bool = False, together: str | None = None) -> DataFrame:
    """Steps 1-3: distinct sales with their population, still as text, without the columns that curation drops."""
    kept = [c for c in sales.columns if c not in CURATION_DROPPED]
    return join_population(sales, population, require_unique_population, kept, together)


def prepare(sales: DataFrame, population: DataFrame, mapping=None,
            require_unique_population: bool = False, together: str | None = None) -> DataFrame:
    """Steps 1-5: the curated rows before name repair."""
    return type_and_derive(distinct_sales(sales, population, require_unique_population, together), mapping)


def stage(df: DataFrame, path: str | None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back (a lineage cut).

    The folder must not exist yet; an existing folder is never replaced.
    """
    if path is None:
        return df
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def repair_names(df: DataFrame) -> DataFrame:
    """Step 6: canonical store name per licence, then owner name per owner number."""
    stores = canonical_names(df, LICENCE, STORE_NAME)
    owners = canonical_names(df, OWNER, OWNER_NAME)
    out = apply_canonical(df, stores, LICENCE, STORE_NAME, drifting_only=True)
    return apply_canonical(out, owners, OWNER, OWNER_NAME, drifting_only=True)


def curate(sales: DataFrame, population: DataFrame, mapping=None,
           stage_path: str | None = None, require_unique_population: bool = False) -> DataFrame:
    """The curated sales table (all six steps), columns in published order.

    ``stage_path`` names a folder in shared storage for the distinct rows, as
    text; with it the fact table is deduplicated once, and the rows of a
    fiscal year lie together, ready to be written by year without a shuffle.
    ``mapping`` replaces the county-to-region lookup.
    """
    rows = stage(distinct_sales(sales, population, require_unique_population, "fiscal_year" if stage_path else None), stage_path)
    return repair_names(type_and_derive(rows, mapping)).select(*CURATED_COLUMNS)


def conform(df: DataFrame, schema) -> DataFrame:
    """Give an extract every declared column: bound by normalised header, missing ones as typed NULLs."""
    df = normalize_names(df)
    present = set(df.columns)
    return df.withColumns({f.name: (F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType)
                           for f in schema.fields})


def read_extract(spark: SparkSession, path: str, schema, input_format: str = "parquet") -> DataFrame:
    """A raw table from Parquet with the declared schema, or from a folder of headed CSV files.

    CSV headers are normalised (``Retailer Location Zip Code`` becomes
    ``retailer_location_zip_code``) and bound by name; every field is read as
    text and the declared columns are then typed with lenient casts.
    """
    if input_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    if input_format != "csv":
        raise ValueError(f"unsupported input format {input_format!r}")
    return conform(read_csv_extract(spark, path), schema)


def stack_sales(extracts: list[DataFrame]) -> DataFrame:
    """Sales extracts of any years as one table; a column that an extract lacks is NULL there."""
    return tables.stack_extracts([conform(e, TICKET_SALES) for e in extracts])


def run(spark: SparkSession, sales: str | list[str], population_path: str, out_path: str, table: str | None = None,
        stage_path: str | None = None, input_format: str = "parquet", sales_tables: list[str] | None = None) -> DataFrame:
    """Curate the extracts at the given locations into partitioned Parquet.

    Replaces the whole output (years absent from the input disappear; a NULL
    fiscal year lands in the default partition) and, when ``table`` is
    given, registers the output in the catalog with its partitions. Rerunning
    on the same inputs rebuilds the same table. ``sales`` names one location
    or several, in ``input_format`` (``parquet`` or ``csv``);
    ``sales_tables`` names catalog tables whose rows are added to them.
    """
    paths = [sales] if isinstance(sales, str) else list(sales)
    extracts = [read_extract(spark, p, TICKET_SALES, input_format) for p in paths]
    extracts += [tables.read_catalog_table(spark, name) for name in sales_tables or []]
    population = read_extract(spark, population_path, ZIP_POPULATION, input_format)
    return publish(spark, stack_sales(extracts), population, out_path, table, stage_path)


def publish(spark: SparkSession, sales: DataFrame, population: DataFrame, out_path: str, table: str | None = None,
            stage_path: str | None = None, replace_all: bool = True) -> DataFrame:
    """Curate, write by fiscal year and register; without ``stage_path`` the staged rows are removed afterwards."""
    with nullcontext(stage_path) if stage_path else scratch_folder(spark, "curate-stage") as stage_at:
        write_partitioned(curate(sales, population, stage_path=stage_at), out_path, "fiscal_year", dynamic=not replace_all, placed=True)
    out = register_table(spark, table, out_path) if table else spark.read.parquet(out_path)
    return out.select(*CURATED_COLUMNS)


def refresh_partitions(spark: SparkSession, extract: DataFrame, population: DataFrame, table_path: str,
                       table: str | None = None, stage_path: str | None = None) -> DataFrame:
    """Curate a new extract and replace only the fiscal-year partitions it contains.

    Partitions of years absent from the extract are left untouched (dynamic
    partition overwrite); a NULL year replaces the default partition. With
    ``table`` the catalog's partition list is refreshed. Rerunning with the
    same extract leaves the same table.
    """
    return publish(spark, extract, population, table_path, table, stage_path, replace_all=False)


def curate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table computed from ``ticket_sales`` and ``zip_population``."""
    prepared = materialize(prepare(tables.ticket_sales(spark, data_dir), tables.zip_population(spark, data_dir)))
    return repair_names(prepared).select(*CURATED_COLUMNS)


def sales_by_region_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figure: net sales, tickets sold and rows per region and fiscal year.

    Counts every curated row, including rows repeated by the population join.
    Only the columns the figure needs are derived, so the name repair, which
    does not change the row count or these columns, is skipped.
    """
    net, price = P.parse_amount("net_ticket_sales_amount"), P.parse_price("ticket_price")
    rows = curated_rows(spark, data_dir, "fiscal_year", "retailer_location_county", "net_ticket_sales_amount", "ticket_price")
    return (rows.select(county_region("retailer_location_county").alias("region"), "fiscal_year", net.alias("net"), unit_count(net, price).alias("tickets"))
            .groupBy("region", "fiscal_year")
            .agg(F.sum("net").alias("net_sales"), F.sum("tickets").alias("tickets_sold"),
                 F.count(F.lit(1)).alias("rows")))


def curated_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Raw columns of the rows that curation keeps: after the population join and duplicate removal."""
    return join_population(tables.ticket_sales(spark, data_dir), tables.zip_population(spark, data_dir), kept=list(columns)).select(*columns)


def canonical_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence -> canonical store name, with its votes and number of spellings."""
    base = curated_rows(spark, data_dir, LICENCE, STORE_NAME)
    return canonical_names(base, LICENCE, STORE_NAME)


def canonical_owner_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner number -> canonical owner name, with its votes and number of spellings."""
    base = curated_rows(spark, data_dir, OWNER, OWNER_NAME)
    return canonical_names(base, OWNER, OWNER_NAME)


def name_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of each licence's store name with frequency and rank."""
    base = curated_rows(spark, data_dir, LICENCE, STORE_NAME)
    return name_variants(base, LICENCE, STORE_NAME)


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.
CURATE_SALES_SQL = f"WITH {CURATED_CTE}\nSELECT * FROM curated"

SALES_BY_REGION_FISCAL_YEAR_SQL = f"""WITH {CURATED_CTE}
SELECT region, fiscal_year, sum(net_ticket_sales_amount) AS net_sales,
       sum(number_of_ticket_sold) AS tickets_sold, count(*) AS rows
FROM curated GROUP BY region, fiscal_year"""


def _canonical_sql(key: str, name: str) -> str:
    return f"""WITH {DEDUPED_SALES_CTE},
votes AS (SELECT {key} AS k, {name} AS n, count(*) AS c FROM deduped_sales WHERE {key} IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY c DESC, n ASC NULLS LAST) AS r,
                  count(*) OVER (PARTITION BY k) AS spellings FROM votes)
SELECT k AS {key}, n AS canonical_name, c AS votes, spellings FROM ranked WHERE r = 1"""


CANONICAL_LOCATION_NAMES_SQL = _canonical_sql("retailer_license_number", "retailer_location_name")
CANONICAL_OWNER_NAMES_SQL = _canonical_sql("owning_entity_retailer_number", "owning_entity_retailer_name")

NAME_VARIANT_REPORT_SQL = f"""WITH {DEDUPED_SALES_CTE},
votes AS (SELECT retailer_license_number, retailer_location_name, count(*) AS name_count
          FROM deduped_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY retailer_license_number
                       ORDER BY name_count DESC, retailer_location_name ASC NULLS LAST) AS INTEGER) AS name_rank
           FROM votes),
top AS (SELECT retailer_license_number, retailer_location_name AS top_name FROM ranked WHERE name_rank = 1)
SELECT r.retailer_license_number, r.retailer_location_name, r.name_count, r.name_rank,
       COALESCE(r.retailer_location_name <> t.top_name
                AND lower(trim(r.retailer_location_name)) = lower(trim(t.top_name)), false) AS is_case_variant
FROM ranked r JOIN top t USING (retailer_license_number)"""
