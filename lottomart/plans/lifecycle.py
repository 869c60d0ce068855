"""Store lifecycle: monthly series, selling life, churn, cohorts, growth, anomalies, ownership.

All windows here are partitioned by licence over one row per licence and
month, so each task holds at most one store's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottomart.functions.parsing import fiscal_year_of
from lottomart.operators.growth import growth, month_index
from lottomart.operators.series import fill_months, month_calendar
from lottomart.plans.common import GROSS, LICENCE, NET, OWNER, RETURNS, net_sales, ratio, with_grand_totals
from lottomart.plans.current import current_sales
from lottomart.plans.sql_base import with_current
from lottomart.sources.files import read_if_stored
from lottomart.sources.workspace import materialize, scratch_folder


def licensed(current: DataFrame) -> DataFrame:
    return current.where(F.col(LICENCE).isNotNull())


def selling_months(current: DataFrame) -> DataFrame:
    """Distinct licences (NULL included), months and fiscal years with rows, stored for repeated use."""
    return materialize(current.select(LICENCE, "month", "fiscal_year").distinct())


def store_months(current: DataFrame) -> DataFrame:
    """One row per licence and month with rows: the month's net sales."""
    return licensed(current).groupBy(LICENCE, "month").agg(net_sales())


def monthly_series(current: DataFrame) -> DataFrame:
    """Gap-free monthly series per store from its first to its last selling month."""
    return fill_months(store_months(current), [LICENCE], "month", "net_sales")


def retailer_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_series(current_sales(spark, data_dir))


def selling_life(current: DataFrame, new_within: int = 11) -> DataFrame:
    """First and last month, active and gap months, and new/active/lapsed status per store."""
    current = selling_months(current)
    latest = current.agg(F.max("month").alias("_m"))
    life = (licensed(current).groupBy(LICENCE)
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count_distinct("month").alias("active_months")))
    span = (month_index("last_month") - month_index("first_month") + 1).cast("bigint")
    status = (F.when(F.col("last_month") < F.col("_m"), F.lit("lapsed"))
              .when(F.col("first_month") > F.add_months(F.col("_m"), -new_within), F.lit("new"))
              .otherwise(F.lit("active")))
    return (with_grand_totals(life, latest)
            .select(LICENCE, "first_month", "last_month", "active_months",
                    (span - F.col("active_months")).alias("gap_months"), status.alias("status")))


def retailer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return selling_life(current_sales(spark, data_dir))


def churn_by_month(current: DataFrame) -> DataFrame:
    """Active, new and lapsed store counts per month of the sales history."""
    stores = licensed(selling_months(current))
    life = stores.groupBy(LICENCE).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    bounds = stores.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = month_calendar(bounds, [], "lo", "hi", "month").join(F.broadcast(bounds.select("hi")), how="inner")
    active = stores.groupBy("month").agg(F.count_distinct(LICENCE).alias("active"))
    new = life.groupBy(F.col("first").alias("month")).agg(F.count(F.lit(1)).alias("new"))
    lapsed = life.groupBy(F.col("last").alias("month")).agg(F.count(F.lit(1)).alias("lapsed"))
    out = cal.join(active, "month", "left").join(new, "month", "left").join(lapsed, "month", "left")
    return out.select("month", F.coalesce("active", F.lit(0)).alias("active"),
                      F.coalesce("new", F.lit(0)).alias("new"),
                      F.when(F.col("month") == F.col("hi"), F.lit(0))
                      .otherwise(F.coalesce("lapsed", F.lit(0))).cast("bigint").alias("lapsed"))


def new_and_lapsed_retailers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_by_month(current_sales(spark, data_dir))


def cohorts(current: DataFrame) -> DataFrame:
    """Retention of each fiscal-year cohort of new stores in every later fiscal year."""
    stores = licensed(selling_months(current))
    first = stores.groupBy(LICENCE).agg(F.min("month").alias("first"))
    cohort = first.select(LICENCE, fiscal_year_of(F.year("first"), F.month("first")).alias("cohort"))
    years = stores.select(LICENCE, "fiscal_year").distinct()
    retained = (years.join(cohort, LICENCE).groupBy("cohort", "fiscal_year")
                .agg(F.count(F.lit(1)).alias("retained")))
    size = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_year = stores.agg(F.max("fiscal_year").alias("last_year"))
    grid = (with_grand_totals(size, last_year)
            .select("cohort", "cohort_size",
                    F.explode(F.sequence(F.col("cohort"), F.col("last_year"))).alias("fiscal_year")))
    out = grid.join(retained, ["cohort", "fiscal_year"], "left")
    kept = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select("cohort", (F.col("fiscal_year") - F.col("cohort")).cast("int").alias("years_since"),
                      "cohort_size", kept.alias("retained"), ratio(kept, "cohort_size").alias("retention"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts(current_sales(spark, data_dir))


def negative_months(current: DataFrame) -> DataFrame:
    agg = (licensed(current).groupBy(LICENCE, "month")
           .agg(net_sales(), F.sum(GROSS).alias("gross_sales"), F.sum(F.abs(RETURNS)).alias("returns"),
                F.array_sort(F.collect_set(F.when(F.col(NET) < 0, F.col("game_category"))))
                .alias("negative_games")))
    return agg.where(F.col("net_sales") < 0)


def negative_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_months(current_sales(spark, data_dir))


def anomalies(current: DataFrame, min_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Store-months more than ``threshold`` population standard deviations from the store's mean."""
    months = store_months(current).where(F.col("net_sales").isNotNull())
    w = Window.partitionBy(LICENCE)
    x = F.col("net_sales").cast("double")
    stats = months.select(LICENCE, "month", "net_sales", F.count(F.lit(1)).over(w).alias("n"),
                          F.avg(x).over(w).alias("mean_net_sales"), F.stddev_pop(x).over(w).alias("d"))
    z = (F.col("net_sales").cast("double") - F.col("mean_net_sales")) / F.col("d")
    return (stats.where((F.col("n") >= min_months) & (F.col("d") > 0))
            .withColumn("z_score", z).where(F.abs("z_score") > threshold)
            .select(LICENCE, "month", "net_sales", "mean_net_sales", "z_score"))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies(current_sales(spark, data_dir))


def store_yearly_growth(current: DataFrame) -> DataFrame:
    yearly = (licensed(current).groupBy(LICENCE, "fiscal_year")
              .agg(net_sales(), F.count_distinct("month").alias("months")))
    return growth(yearly, [LICENCE], F.col("fiscal_year"), "net_sales", 1, "previous_net_sales")


def retailer_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_yearly_growth(current_sales(spark, data_dir))


def monthly_owner(current: DataFrame) -> DataFrame:
    """Each store's owner per month: the owner on most rows, ties to the smaller number."""
    votes = (licensed(current).where(F.col(OWNER).isNotNull())
             .groupBy(LICENCE, "month", OWNER).agg(F.count(F.lit(1)).alias("c")))
    best = F.min_by(F.col(OWNER), F.struct(-F.col("c"), F.col(OWNER)))
    return votes.groupBy(LICENCE, "month").agg(best.alias(OWNER))


def ownership_periods(current: DataFrame) -> DataFrame:
    """Ownership periods per store (gaps and islands over its owned months)."""
    owners = monthly_owner(current)
    by_store = Window.partitionBy(LICENCE).orderBy("month")
    by_owner = Window.partitionBy(LICENCE, OWNER).orderBy("month")
    islands = owners.withColumn("_grp", F.row_number().over(by_store) - F.row_number().over(by_owner))
    periods = (islands.groupBy(LICENCE, OWNER, "_grp")
               .agg(F.min("month").alias("valid_from"), F.max("month").alias("valid_to"),
                    F.count(F.lit(1)).alias("months")))
    last = F.max("valid_to").over(Window.partitionBy(LICENCE))
    return periods.select(LICENCE, OWNER, "valid_from", "valid_to", "months",
                          (F.col("valid_to") == last).alias("is_current"))


def retailer_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_periods(current_sales(spark, data_dir))


def update_ownership_history(stored: DataFrame, current: DataFrame, extract_licences: DataFrame) -> DataFrame:
    """Maintain a stored history table after new extracts.

    Only stores present in the new extract (``extract_licences``: a column
    of licence numbers) can change; their periods are rebuilt from current
    sales, which closes a period when the owner changes and opens the next.
    Every other store keeps its stored rows untouched.
    """
    touched = extract_licences.select(LICENCE).where(F.col(LICENCE).isNotNull()).distinct()
    rebuilt = ownership_periods(current.join(touched, LICENCE, "left_semi"))
    kept = stored.join(touched, LICENCE, "left_anti")
    return kept.unionByName(rebuilt)


def save_ownership_history(spark: SparkSession, current: DataFrame, extract: DataFrame, path: str) -> DataFrame:
    """Bring the history table at ``path`` up to date with an extract that ``current`` already holds.

    The first call writes the whole history. Saving the same extract again
    leaves the same table.
    """
    stored = read_if_stored(spark, path)
    history = ownership_periods(current) if stored is None else update_ownership_history(stored, current, extract)
    # The new version is complete in the scratch folder before the old one is replaced.
    with scratch_folder(spark, "ownership") as stage:
        history.write.parquet(stage)
        spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def owner_changes(current: DataFrame) -> DataFrame:
    """Ownership changes per fiscal year: periods that start after a store's first period.

    Built on ``ownership_periods``; a change is dated by the first month under
    the new owner. ``stores_changed`` counts distinct stores with a change.
    """
    periods = ownership_periods(current)
    first = F.min("valid_from").over(Window.partitionBy(LICENCE))
    changes = (periods.withColumn("_first", first).where(F.col("valid_from") > F.col("_first"))
               .withColumn("fiscal_year", fiscal_year_of(F.year("valid_from"), F.month("valid_from"))))
    return (changes.groupBy("fiscal_year")
            .agg(F.count(F.lit(1)).alias("owner_changes"), F.count_distinct(LICENCE).alias("stores_changed")))


def store_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_changes(current_sales(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

RETAILER_MONTHLY_SALES_SQL = with_current(""",
a AS (SELECT retailer_license_number, month, sum(net_ticket_sales_amount) AS net_sales FROM current_sales
      WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
b AS (SELECT retailer_license_number, min(month) AS lo, max(month) AS hi FROM a GROUP BY ALL),
g AS (SELECT retailer_license_number, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT g.retailer_license_number, g.month, CASE WHEN a.month IS NULL THEN 0 ELSE a.net_sales END AS net_sales,
       a.month IS NOT NULL AS has_rows
FROM g LEFT JOIN a USING (retailer_license_number, month)""")

RETAILER_LIFECYCLE_SQL = with_current(""",
l AS (SELECT retailer_license_number, min(month) AS first_month, max(month) AS last_month,
             count(DISTINCT month) AS active_months FROM current_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL),
m AS (SELECT max(month) AS m FROM current_sales)
SELECT retailer_license_number, first_month, last_month, active_months,
       (date_diff('month', first_month, last_month) + 1 - active_months) AS gap_months,
       CASE WHEN last_month < m THEN 'lapsed' WHEN first_month > m - INTERVAL 11 MONTH THEN 'new' ELSE 'active' END AS status
FROM l, m""")

NEW_AND_LAPSED_RETAILERS_BY_MONTH_SQL = with_current(""",
s AS (SELECT * FROM current_sales WHERE retailer_license_number IS NOT NULL),
l AS (SELECT retailer_license_number, min(month) AS f, max(month) AS t FROM s GROUP BY ALL),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM s),
g AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month, hi FROM b)
SELECT g.month,
       (SELECT count(DISTINCT retailer_license_number) FROM s WHERE s.month = g.month) AS active,
       (SELECT count(*) FROM l WHERE l.f = g.month) AS new,
       CASE WHEN g.month = g.hi THEN 0 ELSE (SELECT count(*) FROM l WHERE l.t = g.month) END AS lapsed
FROM g""")

COHORT_RETENTION_SQL = with_current(""",
s AS (SELECT * FROM current_sales WHERE retailer_license_number IS NOT NULL),
c AS (SELECT retailer_license_number, CAST(year(min(month)) + CASE WHEN month(min(month)) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS cohort
      FROM s GROUP BY ALL),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
g AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(fiscal_year) FROM s))) AS fy FROM sz),
y AS (SELECT DISTINCT retailer_license_number, fiscal_year FROM s)
SELECT g.cohort, CAST(g.fy - g.cohort AS INTEGER) AS years_since, g.cohort_size,
       count(y.retailer_license_number) AS retained, count(y.retailer_license_number)::DOUBLE / g.cohort_size AS retention
FROM g LEFT JOIN (y JOIN c USING (retailer_license_number)) ON c.cohort = g.cohort AND y.fiscal_year = g.fy
GROUP BY g.cohort, g.fy, g.cohort_size""")

NEGATIVE_SALES_REPORT_SQL = with_current("""
SELECT retailer_license_number, month, sum(net_ticket_sales_amount) AS net_sales,
       sum(gross_ticket_sales_amount) AS gross_sales, sum(abs(ticket_returns_amount)) AS returns,
       COALESCE(list_sort(list_distinct(list(game_category) FILTER (WHERE net_ticket_sales_amount < 0 AND game_category IS NOT NULL))), []::VARCHAR[]) AS negative_games
FROM current_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL HAVING sum(net_ticket_sales_amount) < 0""")

SALES_ANOMALIES_SQL = with_current(""",
m AS (SELECT retailer_license_number, month, sum(net_ticket_sales_amount) AS net_sales FROM current_sales
      WHERE retailer_license_number IS NOT NULL GROUP BY ALL HAVING sum(net_ticket_sales_amount) IS NOT NULL),
s AS (SELECT *, count(*) OVER w AS n, avg(net_sales::DOUBLE) OVER w AS mean_net_sales,
             stddev_pop(net_sales::DOUBLE) OVER w AS d FROM m WINDOW w AS (PARTITION BY retailer_license_number))
SELECT retailer_license_number, month, net_sales, mean_net_sales, (net_sales::DOUBLE - mean_net_sales) / d AS z_score
FROM s WHERE n >= 12 AND d > 0 AND abs((net_sales::DOUBLE - mean_net_sales) / d) > 3""")

RETAILER_YOY_GROWTH_SQL = with_current(""",
a AS (SELECT retailer_license_number, fiscal_year, sum(net_ticket_sales_amount) AS net_sales,
             count(DISTINCT month) AS months FROM current_sales WHERE retailer_license_number IS NOT NULL GROUP BY ALL)
SELECT c.*, p.net_sales AS previous_net_sales,
       (c.net_sales - p.net_sales)::DOUBLE / NULLIF(abs(p.net_sales), 0)::DOUBLE AS growth
FROM a c LEFT JOIN a p ON p.retailer_license_number = c.retailer_license_number AND p.fiscal_year = c.fiscal_year - 1""")

RETAILER_OWNERSHIP_HISTORY_SQL = with_current(""",
v AS (SELECT retailer_license_number, month, owning_entity_retailer_number, count(*) AS c FROM current_sales
      WHERE retailer_license_number IS NOT NULL AND owning_entity_retailer_number IS NOT NULL GROUP BY ALL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY retailer_license_number, month
                                                ORDER BY c DESC, owning_entity_retailer_number) AS r FROM v) WHERE r = 1),
i AS (SELECT *, row_number() OVER (PARTITION BY retailer_license_number ORDER BY month)
              - row_number() OVER (PARTITION BY retailer_license_number, owning_entity_retailer_number ORDER BY month) AS g FROM o),
p AS (SELECT retailer_license_number, owning_entity_retailer_number, min(month) AS valid_from, max(month) AS valid_to,
             count(*) AS months FROM i GROUP BY retailer_license_number, owning_entity_retailer_number, g)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY retailer_license_number) AS is_current FROM p""")

STORE_OWNER_CHANGES_SQL = RETAILER_OWNERSHIP_HISTORY_SQL.replace(
    "SELECT *, valid_to = max(valid_to) OVER (PARTITION BY retailer_license_number) AS is_current FROM p",
    """, c AS (SELECT *, min(valid_from) OVER (PARTITION BY retailer_license_number) AS f FROM p)
SELECT CAST(year(valid_from) + CASE WHEN month(valid_from) >= 9 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       count(*) AS owner_changes, count(DISTINCT retailer_license_number) AS stores_changed
FROM c WHERE valid_from > f GROUP BY 1""")
