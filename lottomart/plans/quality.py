"""Data quality: row validation, quality summary, lookups, master-data checks and revisions.

These jobs read the raw extracts as they arrive. Checks are column
expressions evaluated in one pass; per-key reports aggregate to the key
before any join, and joins with the retailer master are at licence level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.functions import parsing as P
from lottomart.functions.regions import UNKNOWN_REGION, county_region, spaceless
from lottomart.operators.joins import broadcast_if_bounded
from lottomart.operators.repeats import distinct_rows, row_identity
from lottomart.plans.common import LICENCE, NET, OWNER, money_total, ratio
from lottomart.plans.curate import AMOUNTS, canonical_location_names
from lottomart.plans.current import CURRENT_COLUMNS, NATURAL_KEY, current_sales, parse_rows
from lottomart.plans.sql_base import DEDUPED_SALES_CTE, REGION_LOOKUP_CTE, dec, month_end, with_current
from lottomart.sources import tables
from lottomart.sources.files import save_table

ZIP = "retailer_location_zip_code"
COUNTY = "retailer_location_county"


def row_checks() -> dict[str, Column]:
    """Validation checks on raw sales rows: name -> true when the row fails it."""
    bad_amount = F.lit(False)
    for a in AMOUNTS:
        bad_amount = bad_amount | P.parse_amount(a).isNull()
    zip_ = F.col(ZIP)
    return {
        "bad_amount": bad_amount,
        "bad_date": P.parse_month_end("month_ending_date").isNull(),
        "bad_price": ~F.coalesce(P.parse_price("ticket_price") > 0, F.lit(False)),
        "no_licence": F.col(LICENCE).isNull(),
        "no_owner": F.col(OWNER).isNull(),
        "no_zip": zip_.isNull() | (zip_ == ""),
        "unknown_region": county_region(COUNTY) == UNKNOWN_REGION,
    }


VALIDATION_COLUMNS = [LICENCE, "calendar_year", "calendar_month", "game_category", "ticket_price",
                      "month_ending_date", "net_ticket_sales_amount", "loaded_at"]


def with_issues(sales: DataFrame) -> DataFrame:
    """Raw rows with ``issues``: the sorted names of the checks they fail."""
    checks = row_checks()
    issues = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in sorted(checks)]))
    return sales.withColumn("issues", issues)


def failing_rows(sales: DataFrame) -> DataFrame:
    return with_issues(sales).where(F.size("issues") > 0).select(*VALIDATION_COLUMNS, "issues")


def validate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return failing_rows(tables.ticket_sales(spark, data_dir))


def quarantine(sales: DataFrame, quarantine_path: str) -> DataFrame:
    """Append failing rows, with their issues, to a quarantine table; return the passing rows.

    Rows already in the table are not added again, so a job can be rerun.
    """
    checked = with_issues(sales)
    failing = checked.where(F.size("issues") > 0)
    try:
        failing = failing.exceptAll(sales.sparkSession.read.schema(failing.schema).parquet(quarantine_path).select(failing.columns))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    failing.write.mode("append").partitionBy("fiscal_year").parquet(quarantine_path)
    return checked.where(F.size("issues") == 0).drop("issues")


def quality_summary(sales: DataFrame) -> DataFrame:
    """Failures per check and raw fiscal year, plus exact repeats (rows minus distinct rows).

    Equal rows are counted first. They are told apart by hashes of all columns, so only
    those, the year and the failed checks (one bit each) are shuffled.
    """
    checks = row_checks()
    names = sorted(checks)
    failed = reduce(Column.bitwiseOR, [F.when(checks[n], F.lit(1 << i)).otherwise(0) for i, n in enumerate(names)])
    counted = (sales.select("fiscal_year", failed.alias("_failed"), *row_identity(sales.columns))
               .groupBy("fiscal_year", "_failed", "_row_a", "_row_b").agg(F.count(F.lit(1)).alias("_copies")))
    per_year = counted.groupBy("fiscal_year").agg(
        F.sum("_copies").alias("total_rows"), (F.sum("_copies") - F.count(F.lit(1))).alias("exact_repeat"),
        *[F.sum(F.when(F.col("_failed").bitwiseAND(F.lit(1 << i)) > 0, F.col("_copies")).otherwise(0)).alias(n) for i, n in enumerate(names)])
    long = per_year.unpivot(["fiscal_year", "total_rows"], names + ["exact_repeat"], "check_name", "failed_rows")
    return long.select("fiscal_year", "check_name", F.col("failed_rows").cast("bigint").alias("failed_rows"),
                       "total_rows", ratio("failed_rows", "total_rows").alias("share"))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_summary(tables.ticket_sales(spark, data_dir))


def key_conflicts(population: DataFrame) -> DataFrame:
    """ZIP keys (as the curation join sees them) with more than one distinct raw row."""
    norm = population.select(P.normalize_key(ZIP).alias(ZIP), P.parse_count("population").alias("p"))
    stats = norm.groupBy(ZIP).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("p") + F.max(F.col("p").isNull().cast("int"))).alias("distinct_populations"),
        F.min("p").alias("min_population"), F.max("p").alias("max_population"))
    distinct = (population.distinct().groupBy(P.normalize_key(ZIP).alias(ZIP))
                .agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") > 1))
    return stats.join(distinct, ZIP, "left_semi").select(
        ZIP, "rows", F.col("distinct_populations").cast("bigint").alias("distinct_populations"),
        "min_population", "max_population")


def population_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_conflicts(tables.zip_population(spark, data_dir))


def clean_population_dimension(population: DataFrame) -> DataFrame:
    """One row per cleaned ZIP: largest population, raw row count and a conflict flag."""
    rows = population.select(P.clean_zip(ZIP).alias("zip"),
                             P.parse_grouped_count("population").alias("population"))
    return (rows.where(F.col("zip").isNotNull()).groupBy("zip")
            .agg(F.max("population").alias("population"), F.count(F.lit(1)).alias("source_rows"),
                 (F.count_distinct("population") > 1).alias("conflicting")))


def clean_zip_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_population_dimension(tables.zip_population(spark, data_dir))


def suggested_region(county: Column | str) -> Column:
    """Region after forgiving normalisation (trim, case, ' county' suffix, spaces)."""
    return county_region(county, spaceless(), default=None,
                         normalize=lambda c: F.regexp_replace(P.county_key(c), " ", ""))


def unknown_counties(sales: DataFrame) -> DataFrame:
    rows = (distinct_rows(sales, [COUNTY, LICENCE, NET]).where(county_region(COUNTY) == UNKNOWN_REGION)
            .groupBy(COUNTY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(LICENCE).alias("licences"),
                 F.sum(P.parse_amount(NET)).alias("net_sales")))
    return rows.withColumn("suggested_region", suggested_region(COUNTY))


def unknown_county_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_counties(tables.ticket_sales(spark, data_dir))


def orphans(sales: DataFrame, retailers: DataFrame) -> DataFrame:
    """Licences in the extracts that the retailer master does not know."""
    month = P.month_start("calendar_year", "calendar_month")
    per = (sales.where(F.col(LICENCE).isNotNull()).groupBy(LICENCE)
           .agg(F.count(F.lit(1)).alias("rows"), F.min(month).alias("first_month"),
                F.max(month).alias("last_month"), F.sum(P.parse_amount(NET)).alias("net_sales")))
    return per.join(retailers.select(LICENCE), LICENCE, "left_anti")


def orphan_sales_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphans(tables.ticket_sales(spark, data_dir), tables.retailers(spark, data_dir))


def master_mismatches(sales: DataFrame, retailers: DataFrame) -> DataFrame:
    """Licences whose master ZIP or county is absent from what their sales rows report."""
    per = (sales.where(F.col(LICENCE).isNotNull()).groupBy(LICENCE)
           .agg(F.array_sort(F.collect_set(P.zip5(ZIP))).alias("sales_zips"),
                F.array_sort(F.collect_set(P.county_key(COUNTY))).alias("sales_counties")))
    master = retailers.select(LICENCE, P.zip5(ZIP).alias("_mz"), P.county_key(COUNTY).alias("_mc"))
    joined = per.join(master, LICENCE)

    def mismatch(value: str, values: str) -> Column:
        return (F.col(value).isNotNull() & (F.size(values) > 0)
                & ~F.array_contains(F.col(values), F.col(value)))

    return (joined.select(LICENCE, mismatch("_mz", "sales_zips").alias("zip_mismatch"),
                          mismatch("_mc", "sales_counties").alias("county_mismatch"),
                          "sales_zips", "sales_counties")
            .where(F.col("zip_mismatch") | F.col("county_mismatch")))


def master_sales_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_mismatches(tables.ticket_sales(spark, data_dir), tables.retailers(spark, data_dir))


def retailer_dimension_of(retailers: DataFrame, names: DataFrame, current: DataFrame) -> DataFrame:
    """One row per master licence with its repaired name, region, type and sales span."""
    span = (current.where(F.col(LICENCE).isNotNull()).groupBy(LICENCE)
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.sum(NET).alias("total_net_sales")))
    rtype = F.when(F.col(LICENCE) == F.col(OWNER), F.lit("Independent")).otherwise(F.lit("Chain"))
    return (retailers
            .join(names.select(LICENCE, F.col("canonical_name").alias("sales_name")), LICENCE, "left")
            .join(span, LICENCE, "left")
            .select(LICENCE, "retailer_location_name", COUNTY, ZIP, OWNER, "license_status", "sales_name",
                    county_region(COUNTY).alias("region"), rtype.alias("retailer_type"),
                    "first_month", "last_month", "total_net_sales"))


def retailer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return retailer_dimension_of(tables.retailers(spark, data_dir), canonical_location_names(spark, data_dir),
                                 current_sales(spark, data_dir))


def publish_retailer_dimension(spark: SparkSession, data_dir: str, table: str, path: str | None = None) -> DataFrame:
    """Write the retailer dimension as a catalog table, replacing the previous version."""
    return save_table(retailer_dimension(spark, data_dir), table, path)


def reconciliation(sales: DataFrame) -> DataFrame:
    """Where each fiscal year's raw rows and money went: replaced by a revision, repeated, or in current sales.

    Also counts net amounts that could not be read, with their value once
    currency signs and thousands separators are taken out. Equal rows are
    counted first, so the search for later revisions sees each only once; both
    steps use the placement by licence, month and game that current sales use.
    """
    text = F.col(NET)
    unread = text.isNotNull() & (text != "") & P.parse_amount(text).isNull()
    hidden = F.when(unread, P.parse_amount(F.regexp_replace(text, "[$,]", "")))
    spread = (sales.withColumn("_month", P.month_start("calendar_year", "calendar_month"))
              .repartition(LICENCE, "_month", "game_category"))
    rows = (parse_rows(spread, extra={"unread": unread.cast("int"), "hidden": hidden}).groupBy(*CURRENT_COLUMNS)
            .agg(F.count("*").alias("n"), F.sum("unread").alias("unread"), F.sum("hidden").alias("hidden")))
    complete = F.lit(True)
    for key in NATURAL_KEY:
        complete = complete & F.col(key).isNotNull()
    latest = F.max("loaded_at").over(Window.partitionBy(*NATURAL_KEY))
    replaced = rows.withColumn("replaced", complete & F.coalesce(F.col("loaded_at") < latest, F.lit(False)))
    kinds = {"raw": F.col("n"), "superseded": F.when(F.col("replaced"), F.col("n")).otherwise(0),
             "repeated": F.when(F.col("replaced"), 0).otherwise(F.col("n") - 1), "current": F.when(F.col("replaced"), 0).otherwise(1)}
    net = F.coalesce(F.col(NET), F.lit(0)).cast("decimal(20,2)")
    money = lambda amount: money_total(F.coalesce(F.sum(amount), F.lit(0)))
    return replaced.groupBy("fiscal_year").agg(
        *[F.sum(n).cast("long").alias(f"{kind}_rows") for kind, n in kinds.items()],
        *[money(net * n.cast("decimal(10,0)")).alias(f"{kind}_net") for kind, n in kinds.items()],
        F.coalesce(F.sum("unread"), F.lit(0)).cast("long").alias("unread_rows"), money(F.col("hidden")).alias("unread_net"))


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation(tables.ticket_sales(spark, data_dir))


def revisions(sales: DataFrame) -> DataFrame:
    """Sales facts loaded more than once, with their first and final net amounts."""
    parsed = parse_rows(sales).where(F.col(LICENCE).isNotNull())
    net = F.col(NET)
    first = F.min_by(net, F.struct(F.col("loaded_at"), net.isNull(), -net))
    last = F.max_by(net, F.struct(F.col("loaded_at"), net.isNotNull(), net))
    agg = (parsed.groupBy(LICENCE, "month", "game_category", "ticket_price")
           .agg(F.count_distinct("loaded_at").alias("versions"),
                F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
                first.alias("first_net_sales"), last.alias("last_net_sales")))
    return (agg.where(F.col("versions") > 1)
            .withColumn("change", F.col("last_net_sales") - F.col("first_net_sales")))


def sales_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions(tables.ticket_sales(spark, data_dir))


def lateness(sales: DataFrame) -> DataFrame:
    """Rows and net sales per fiscal year by how many days after month end they arrived."""
    month_end_ = F.last_day(P.month_start("calendar_year", "calendar_month"))
    lag = F.datediff(P.utc_date("loaded_at"), month_end_)
    bucket = (F.when(lag <= 30, "0-30").when(lag <= 90, "31-90").when(lag <= 365, "91-365")
              .otherwise(">365"))
    return (distinct_rows(sales, ["calendar_year", "calendar_month", "loaded_at", NET])
            .select(P.fiscal_year_of("calendar_year", "calendar_month").alias("fiscal_year"),
                    bucket.alias("lag_bucket"), P.parse_amount(NET).alias("n"))
            .groupBy("fiscal_year", "lag_bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("net_sales")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness(tables.ticket_sales(spark, data_dir))


def per_capita(current: DataFrame, population: DataFrame) -> DataFrame:
    """Yearly net sales per ZIP beside the ZIP's population and sales per resident."""
    pops = (population.select(P.zip5(ZIP).alias("zip"), P.parse_count("population").alias("p"))
            .where(F.col("zip").isNotNull()).groupBy("zip").agg(F.max("p").alias("population")))
    sales = (current.withColumn("zip", P.zip5(ZIP)).where(F.col("zip").isNotNull())
             .groupBy("fiscal_year", "zip").agg(F.sum(NET).alias("net_sales")))
    return (sales.join(broadcast_if_bounded(pops), "zip", "left")
            .select("fiscal_year", "zip", "net_sales", "population",
                    ratio("net_sales", "population").alias("sales_per_capita")))


def sales_per_capita_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_capita(current_sales(spark, data_dir), tables.zip_population(spark, data_dir))


def county_density(current: DataFrame, population: DataFrame) -> DataFrame:
    """Selling stores per 10,000 residents per county and fiscal year.

    A ZIP belongs to the county (trimmed, lower-cased, ' county' removed)
    named on most current-sales rows with that five-character ZIP, ties to
    the smaller name; a county's population is the sum of the cleaned
    populations of its ZIPs. Stores are distinct licences whose rows name
    the county that year.
    """
    rows = (current.where(F.col(LICENCE).isNotNull())
            .select(LICENCE, "fiscal_year", P.county_key(COUNTY).alias("county"), P.zip5(ZIP).alias("zip")))
    votes = (rows.where(F.col("county").isNotNull() & F.col("zip").isNotNull())
             .groupBy("zip", "county").agg(F.count(F.lit(1)).alias("c")))
    zip_county = votes.groupBy("zip").agg(F.min_by("county", F.struct(-F.col("c"), F.col("county"))).alias("county"))
    pops = (clean_population_dimension(population).select(P.zip5("zip").alias("zip"), "population")
            .groupBy("zip").agg(F.max("population").alias("population")))
    county_pop = (zip_county.join(pops, "zip").groupBy("county")
                  .agg(F.sum("population").alias("population")))
    stores_ = (rows.where(F.col("county").isNotNull()).groupBy("county", "fiscal_year")
               .agg(F.count_distinct(LICENCE).alias("stores")))
    out = stores_.join(broadcast_if_bounded(county_pop), "county", "left")
    return out.select("county", "fiscal_year", "stores", "population",
                      (10000 * ratio("stores", "population")).alias("stores_per_10k"))


def retailer_density_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_density(current_sales(spark, data_dir), tables.zip_population(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

def _validation_sql() -> dict[str, str]:
    bad_amount = " OR ".join(f"{dec(a)} IS NULL" for a in AMOUNTS)
    return {
        "bad_amount": f"({bad_amount})",
        "bad_date": f"({month_end('month_ending_date')} IS NULL)",
        "bad_price": f"(NOT COALESCE({dec('ticket_price', 10, 2)} > 0, false))",
        "no_licence": "(retailer_license_number IS NULL)",
        "no_owner": "(owning_entity_retailer_number IS NULL)",
        "no_zip": "(retailer_location_zip_code IS NULL OR retailer_location_zip_code = '')",
        "unknown_region": "(rl.region IS NULL)",
    }


_VALIDATION = _validation_sql()

VALIDATE_SALES_ROWS_SQL = f"""WITH {REGION_LOOKUP_CTE},
c AS (SELECT s.*, list_filter([{', '.join(f"CASE WHEN {_VALIDATION[n]} THEN '{n}' END" for n in sorted(_VALIDATION))}],
                             lambda x: x IS NOT NULL) AS issues
      FROM ticket_sales s LEFT JOIN region_lookup rl ON rl.county = lower(s.retailer_location_county))
SELECT retailer_license_number, calendar_year, calendar_month, game_category, ticket_price, month_ending_date,
       net_ticket_sales_amount, loaded_at, issues FROM c WHERE len(issues) > 0"""

DATA_QUALITY_SUMMARY_SQL = f"""WITH {REGION_LOOKUP_CTE},
f AS (SELECT s.fiscal_year, {', '.join(f"{_VALIDATION[n]}::INT AS {n}" for n in sorted(_VALIDATION))}
      FROM ticket_sales s LEFT JOIN region_lookup rl ON rl.county = lower(s.retailer_location_county)),
y AS (SELECT fiscal_year, count(*) AS total_rows, {', '.join(f"sum({n}) AS {n}" for n in sorted(_VALIDATION))}
      FROM f GROUP BY ALL),
d AS (SELECT fiscal_year, count(*) AS d FROM (SELECT DISTINCT * FROM ticket_sales) GROUP BY ALL),
w AS (SELECT y.*, y.total_rows - d.d AS exact_repeat FROM y JOIN d ON y.fiscal_year IS NOT DISTINCT FROM d.fiscal_year),
l AS (UNPIVOT w ON {', '.join(sorted(_VALIDATION))}, exact_repeat INTO NAME check_name VALUE failed_rows)
SELECT fiscal_year, check_name, CAST(failed_rows AS BIGINT) AS failed_rows, total_rows,
       failed_rows::DOUBLE / total_rows AS share FROM l"""

POPULATION_KEY_CONFLICTS_SQL = """WITH n AS (
  SELECT CASE WHEN retailer_location_zip_code IS NULL OR retailer_location_zip_code = '' THEN 'UNKNOWN'
              ELSE retailer_location_zip_code END AS retailer_location_zip_code,
         CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS p
  FROM zip_population),
d AS (SELECT CASE WHEN retailer_location_zip_code IS NULL OR retailer_location_zip_code = '' THEN 'UNKNOWN'
                  ELSE retailer_location_zip_code END AS z, count(*) AS c
      FROM (SELECT DISTINCT * FROM zip_population) GROUP BY ALL HAVING count(*) > 1)
SELECT retailer_location_zip_code, count(*) AS rows, count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS distinct_populations,
       min(p) AS min_population, max(p) AS max_population
FROM n WHERE retailer_location_zip_code IN (SELECT z FROM d) GROUP BY ALL"""

CLEAN_ZIP_POPULATION_SQL = """WITH r AS (
  SELECT NULLIF(regexp_replace(trim(retailer_location_zip_code), '\\.0$', ''), '') AS zip,
         CASE WHEN regexp_full_match(population, '[0-9]+(,[0-9]+)*') THEN TRY_CAST(replace(population, ',', '') AS BIGINT) END AS population
  FROM zip_population)
SELECT zip, max(population) AS population, count(*) AS source_rows, count(DISTINCT population) > 1 AS conflicting
FROM r WHERE zip IS NOT NULL GROUP BY ALL"""


def _spaceless_values() -> str:
    rows = ", ".join(f"('{c}', '{r}')" for r, cs in sorted(spaceless().items()) for c in cs)
    return f"(SELECT * FROM (VALUES {rows}) AS t(county, region))"


UNKNOWN_COUNTY_VALUES_SQL = f"""WITH {REGION_LOOKUP_CTE},
d AS (SELECT DISTINCT * FROM ticket_sales),
u AS (SELECT d.* FROM d LEFT JOIN region_lookup rl ON rl.county = lower(d.retailer_location_county) WHERE rl.region IS NULL),
a AS (SELECT retailer_location_county, count(*) AS rows, count(DISTINCT retailer_license_number) AS licences,
             sum({dec('net_ticket_sales_amount')}) AS net_sales FROM u GROUP BY ALL)
SELECT a.*, s.region AS suggested_region FROM a LEFT JOIN {_spaceless_values()} s
  ON s.county = replace(regexp_replace(lower(trim(a.retailer_location_county)), ' county$', ''), ' ', '')"""

ORPHAN_SALES_LICENCES_SQL = f"""
SELECT retailer_license_number, count(*) AS rows, min(make_date(calendar_year, calendar_month, 1)) AS first_month,
       max(make_date(calendar_year, calendar_month, 1)) AS last_month, sum({dec('net_ticket_sales_amount')}) AS net_sales
FROM ticket_sales WHERE retailer_license_number IS NOT NULL
  AND retailer_license_number NOT IN (SELECT retailer_license_number FROM retailers WHERE retailer_license_number IS NOT NULL)
GROUP BY ALL"""

_Z5 = "CASE WHEN trim({0}) <> '' THEN substr(trim({0}), 1, 5) END"
_CK = "regexp_replace(lower(trim({0})), ' county$', '')"

MASTER_SALES_MISMATCH_SQL = f"""WITH s AS (
  SELECT retailer_license_number,
         list_sort(list_distinct(list({_Z5.format('retailer_location_zip_code')}) FILTER (WHERE {_Z5.format('retailer_location_zip_code')} IS NOT NULL))) AS sales_zips,
         list_sort(list_distinct(list({_CK.format('retailer_location_county')}) FILTER (WHERE retailer_location_county IS NOT NULL))) AS sales_counties
  FROM ticket_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
j AS (SELECT s.*, {_Z5.format('r.retailer_location_zip_code')} AS mz, {_CK.format('r.retailer_location_county')} AS mc
      FROM s JOIN retailers r USING (retailer_license_number)),
f AS (SELECT retailer_license_number,
             COALESCE(mz IS NOT NULL AND len(sales_zips) > 0 AND NOT list_contains(sales_zips, mz), false) AS zip_mismatch,
             COALESCE(mc IS NOT NULL AND len(sales_counties) > 0 AND NOT list_contains(sales_counties, mc), false) AS county_mismatch,
             sales_zips, sales_counties FROM j)
SELECT * FROM f WHERE zip_mismatch OR county_mismatch"""

SALES_REVISION_AUDIT_SQL = with_current(""",
k AS (SELECT retailer_license_number, month, game_category, ticket_price, count(DISTINCT loaded_at) AS versions,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM parsed_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT loaded_at) > 1),
f AS (SELECT k.*,
        (SELECT max(p.net_ticket_sales_amount) FROM parsed_sales p WHERE p.retailer_license_number = k.retailer_license_number
           AND p.month = k.month AND p.game_category IS NOT DISTINCT FROM k.game_category
           AND p.ticket_price IS NOT DISTINCT FROM k.ticket_price AND p.loaded_at = k.first_loaded_at) AS first_net_sales,
        (SELECT max(p.net_ticket_sales_amount) FROM parsed_sales p WHERE p.retailer_license_number = k.retailer_license_number
           AND p.month = k.month AND p.game_category IS NOT DISTINCT FROM k.game_category
           AND p.ticket_price IS NOT DISTINCT FROM k.ticket_price AND p.loaded_at = k.last_loaded_at) AS last_net_sales
      FROM k)
SELECT *, last_net_sales - first_net_sales AS change FROM f""")

SALES_RECONCILIATION_SQL = with_current(f""",
later AS (SELECT retailer_license_number, month, game_category, ticket_price, max(loaded_at) AS latest FROM parsed_sales GROUP BY ALL),
gone AS (SELECT p.fiscal_year, count(*) AS n, sum(p.net_ticket_sales_amount) AS net
         FROM parsed_sales p JOIN later l USING (retailer_license_number, month, game_category, ticket_price) WHERE p.loaded_at < l.latest GROUP BY ALL),
kept AS (SELECT fiscal_year, count(*) AS n, sum(net_ticket_sales_amount) AS net FROM current_sales GROUP BY ALL),
every AS (SELECT fiscal_year, count(*) AS n, sum(net_ticket_sales_amount) AS net FROM parsed_sales GROUP BY ALL),
unread AS (SELECT CAST(calendar_year + CASE WHEN calendar_month >= 9 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year, count(*) AS n,
                  sum({dec("replace(replace(net_ticket_sales_amount, '$', ''), ',', '')")}) AS net
           FROM ticket_sales WHERE net_ticket_sales_amount <> '' AND {dec('net_ticket_sales_amount')} IS NULL GROUP BY ALL)
SELECT e.fiscal_year, e.n AS raw_rows, coalesce(g.n, 0) AS superseded_rows, e.n - coalesce(g.n, 0) - k.n AS repeated_rows, k.n AS current_rows,
       coalesce(e.net, 0) AS raw_net, coalesce(g.net, 0) AS superseded_net, coalesce(e.net, 0) - coalesce(g.net, 0) - coalesce(k.net, 0) AS repeated_net,
       coalesce(k.net, 0) AS current_net, coalesce(u.n, 0) AS unread_rows, coalesce(u.net, 0) AS unread_net
FROM every e LEFT JOIN gone g ON g.fiscal_year IS NOT DISTINCT FROM e.fiscal_year LEFT JOIN kept k ON k.fiscal_year IS NOT DISTINCT FROM e.fiscal_year
     LEFT JOIN unread u ON u.fiscal_year IS NOT DISTINCT FROM e.fiscal_year""")

LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (SELECT DISTINCT * FROM ticket_sales),
l AS (SELECT CAST(calendar_year + CASE WHEN calendar_month >= 9 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
             date_diff('day', last_day(make_date(calendar_year, calendar_month, 1)), CAST(timezone('UTC', loaded_at) AS DATE)) AS lag,
             {dec('net_ticket_sales_amount')} AS n FROM d)
SELECT fiscal_year, CASE WHEN lag <= 30 THEN '0-30' WHEN lag <= 90 THEN '31-90' WHEN lag <= 365 THEN '91-365' ELSE '>365' END AS lag_bucket,
       count(*) AS rows, sum(n) AS net_sales FROM l GROUP BY ALL"""

SALES_PER_CAPITA_BY_ZIP_SQL = with_current(f""",
p AS (SELECT {_Z5.format('retailer_location_zip_code')} AS zip,
             max(CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END) AS population
      FROM zip_population GROUP BY ALL),
s AS (SELECT fiscal_year, {_Z5.format('retailer_location_zip_code')} AS zip, sum(net_ticket_sales_amount) AS net_sales
      FROM current_sales GROUP BY ALL)
SELECT s.fiscal_year, s.zip, s.net_sales, p.population, s.net_sales::DOUBLE / NULLIF(p.population, 0)::DOUBLE AS sales_per_capita
FROM s LEFT JOIN p ON p.zip = s.zip WHERE s.zip IS NOT NULL""")

RETAILER_DIMENSION_SQL = with_current(f""",
{DEDUPED_SALES_CTE.replace(REGION_LOOKUP_CTE + ',', '', 1)},
votes AS (SELECT retailer_license_number AS k, retailer_location_name AS n, count(*) AS c FROM deduped_sales
          WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
names AS (SELECT k, n FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY c DESC, n ASC NULLS LAST) AS r FROM votes) WHERE r = 1),
span AS (SELECT retailer_license_number, min(month) AS first_month, max(month) AS last_month,
                sum(net_ticket_sales_amount) AS total_net_sales FROM current_sales GROUP BY ALL)
SELECT r.retailer_license_number, r.retailer_location_name, r.retailer_location_county, r.retailer_location_zip_code,
       r.owning_entity_retailer_number, r.license_status, names.n AS sales_name, COALESCE(rl.region, 'Unknown') AS region,
       CASE WHEN r.retailer_license_number = r.owning_entity_retailer_number THEN 'Independent' ELSE 'Chain' END AS retailer_type,
       span.first_month, span.last_month, span.total_net_sales
FROM retailers r LEFT JOIN names ON names.k = r.retailer_license_number
LEFT JOIN span ON span.retailer_license_number = r.retailer_license_number
LEFT JOIN region_lookup rl ON rl.county = lower(r.retailer_location_county)""")

RETAILER_DENSITY_BY_COUNTY_SQL = with_current(f""",
r AS (SELECT retailer_license_number, fiscal_year, {_CK.format('retailer_location_county')} AS county,
             {_Z5.format('retailer_location_zip_code')} AS zip FROM current_sales WHERE retailer_license_number IS NOT NULL),
v AS (SELECT zip, county, count(*) AS c FROM r WHERE county IS NOT NULL AND zip IS NOT NULL GROUP BY ALL),
zc AS (SELECT zip, county FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY c DESC, county) AS k FROM v) WHERE k = 1),
cz AS (SELECT NULLIF(regexp_replace(trim(retailer_location_zip_code), '\\.0$', ''), '') AS z,
              CASE WHEN regexp_full_match(population, '[0-9]+(,[0-9]+)*') THEN TRY_CAST(replace(population, ',', '') AS BIGINT) END AS p
       FROM zip_population),
zp AS (SELECT substr(z, 1, 5) AS zip, max(p) AS population FROM (SELECT z, max(p) AS p FROM cz WHERE z IS NOT NULL GROUP BY z) GROUP BY 1),
cp AS (SELECT zc.county, sum(zp.population) AS population FROM zc JOIN zp USING (zip) GROUP BY 1),
s AS (SELECT county, fiscal_year, count(DISTINCT retailer_license_number) AS stores FROM r WHERE county IS NOT NULL GROUP BY ALL)
SELECT s.county, s.fiscal_year, s.stores, cp.population,
       10000 * s.stores::DOUBLE / NULLIF(cp.population, 0)::DOUBLE AS stores_per_10k
FROM s LEFT JOIN cp USING (county)""")
