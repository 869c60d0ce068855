"""Shared SQL (DuckDB dialect) for the reference queries of the jobs.

Each job module states what it returns as a plain SQL constant over the raw
tables registered as views under their own names; tests run those constants
in DuckDB and compare with the Spark job. This module holds the common
parts: parsing, the region lookup, current sales and the curated rows.
"""

from __future__ import annotations

from lottomart.functions.regions import county_to_region_map


def dec(col: str, p: int = 20, s: int = 2) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({col} AS DECIMAL({p},{s})) END)")


def month_end(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)")


def _region_values() -> str:
    rows = ", ".join(f"('{c}', '{r}')" for c, r in sorted(county_to_region_map().items()))
    return f"SELECT * FROM (VALUES {rows}) AS t(county, region)"


REGION_LOOKUP_CTE = f"region_lookup AS ({_region_values()})"


def current_cte(extra: tuple[str, ...] = ()) -> str:
    """Current sales: the latest load per natural key; rows with an incomplete key are only deduplicated.

    ``extra`` names further money columns to parse and keep.
    """
    parsed = "".join(f"{dec('s.' + c)} AS {c}, " for c in extra)
    kept = "".join(f"{c}, " for c in extra)
    return f"""
{REGION_LOOKUP_CTE},
parsed_sales AS (
  SELECT make_date(s.calendar_year, s.calendar_month, 1) AS month,
         CAST(s.calendar_year + CASE WHEN s.calendar_month >= 9 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         s.retailer_license_number, s.owning_entity_retailer_number,
         CASE WHEN s.retailer_license_number IS NULL OR s.owning_entity_retailer_number IS NULL THEN 'Unknown'
              WHEN s.retailer_license_number = s.owning_entity_retailer_number THEN 'Independent'
              ELSE 'Chain' END AS retailer_type,
         COALESCE(rl.region, 'Unknown') AS region,
         s.retailer_location_county, s.retailer_location_zip_code, s.game_category,
         {dec('s.ticket_price', 10, 2)} AS ticket_price,
         {dec('s.gross_ticket_sales_amount')} AS gross_ticket_sales_amount,
         {dec('s.ticket_returns_amount')} AS ticket_returns_amount,
         {dec('s.net_ticket_sales_amount')} AS net_ticket_sales_amount,
         CASE WHEN {dec('s.ticket_price', 10, 2)} > 0
              THEN round(abs({dec('s.net_ticket_sales_amount')})::DOUBLE / {dec('s.ticket_price', 10, 2)}::DOUBLE, 13)
              ELSE 0 END AS number_of_ticket_sold,
         {parsed}s.loaded_at
  FROM ticket_sales s LEFT JOIN region_lookup rl ON rl.county = lower(s.retailer_location_county)
),
current_sales AS (
  SELECT DISTINCT month, fiscal_year, retailer_license_number, owning_entity_retailer_number,
         retailer_type, region, retailer_location_county, retailer_location_zip_code, game_category,
         ticket_price, gross_ticket_sales_amount, ticket_returns_amount, net_ticket_sales_amount,
         number_of_ticket_sold, {kept}loaded_at
  FROM (SELECT *, max(loaded_at) OVER (PARTITION BY retailer_license_number, month, game_category, ticket_price) AS latest
        FROM parsed_sales)
  WHERE retailer_license_number IS NULL OR month IS NULL OR game_category IS NULL
        OR ticket_price IS NULL OR loaded_at = latest
)"""


def with_current(select_sql: str, extra: tuple[str, ...] = ()) -> str:
    """A query over the ``current_sales`` CTE."""
    return f"WITH {current_cte(extra)}\n{select_sql}"


# The population join and duplicate removal that precede curation.
DEDUPED_SALES_CTE = f"""
{REGION_LOOKUP_CTE},
population_clean AS (
  SELECT CASE WHEN retailer_location_zip_code IS NULL OR retailer_location_zip_code = '' THEN 'UNKNOWN'
              ELSE retailer_location_zip_code END AS zip,
         CASE WHEN regexp_full_match(population, '[0-9]+') THEN TRY_CAST(population AS BIGINT) END AS population
  FROM zip_population
),
deduped_sales AS (
  SELECT DISTINCT s.* EXCLUDE (retailer_location_zip_code),
         CASE WHEN s.retailer_location_zip_code IS NULL OR s.retailer_location_zip_code = '' THEN 'UNKNOWN'
              ELSE s.retailer_location_zip_code END AS retailer_location_zip_code,
         p.population
  FROM ticket_sales s LEFT JOIN population_clean p
    ON p.zip = CASE WHEN s.retailer_location_zip_code IS NULL OR s.retailer_location_zip_code = '' THEN 'UNKNOWN'
                    ELSE s.retailer_location_zip_code END
)"""

CURATED_CTE = f"""
{DEDUPED_SALES_CTE},
typed AS (
  SELECT d.retailer_location_zip_code, d.fiscal_year, d.fiscal_month,
         {month_end('d.month_ending_date')} AS month_ending_date,
         d.retailer_license_number, d.retailer_location_address_1, d.retailer_location_city,
         d.retailer_location_county, d.owning_entity_retailer_number, d.game_category,
         {dec('d.ticket_price', 10, 2)} AS ticket_price,
         {dec('d.gross_ticket_sales_amount')} AS gross_ticket_sales_amount,
         {dec('d.promotional_tickets_amount')} AS promotional_tickets_amount,
         {dec('d.cancelled_tickets_amount')} AS cancelled_tickets_amount,
         {dec('d.ticket_returns_amount')} AS ticket_returns_amount,
         {dec('d.net_ticket_sales_amount')} AS net_ticket_sales_amount,
         d.loaded_at, d.population,
         CASE WHEN d.retailer_license_number = d.owning_entity_retailer_number THEN 'Self-Owned Retailer'
              ELSE d.owning_entity_retailer_name END AS retailer_group,
         COALESCE(rl.region, 'Unknown') AS region,
         d.retailer_location_name AS raw_location_name,
         d.owning_entity_retailer_name AS raw_owner_name
  FROM deduped_sales d LEFT JOIN region_lookup rl ON rl.county = lower(d.retailer_location_county)
),
store_votes AS (
  SELECT retailer_license_number AS k, raw_location_name AS n, count(*) AS c FROM typed
  WHERE retailer_license_number IS NOT NULL GROUP BY ALL
),
store_winner AS (
  SELECT k, n FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY c DESC, n ASC NULLS LAST) AS r
                    FROM store_votes) WHERE r = 1
),
owner_votes AS (
  SELECT owning_entity_retailer_number AS k, raw_owner_name AS n, count(*) AS c FROM typed
  WHERE owning_entity_retailer_number IS NOT NULL GROUP BY ALL
),
owner_winner AS (
  SELECT k, n FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY c DESC, n ASC NULLS LAST) AS r
                    FROM owner_votes) WHERE r = 1
),
curated AS (
  SELECT t.* EXCLUDE (raw_location_name, raw_owner_name),
         abs(t.cancelled_tickets_amount) AS cancelled_tickets_amount_positive,
         abs(t.ticket_returns_amount) AS ticket_returns_amount_positive,
         CASE WHEN t.ticket_price > 0 THEN round(abs(t.ticket_returns_amount)::DOUBLE / t.ticket_price::DOUBLE, 13) ELSE 0 END
           AS number_of_ticket_returned,
         CASE WHEN t.ticket_price > 0 THEN round(abs(t.net_ticket_sales_amount)::DOUBLE / t.ticket_price::DOUBLE, 13) ELSE 0 END
           AS number_of_ticket_sold,
         CASE WHEN t.net_ticket_sales_amount < 0 THEN 1 ELSE 0 END AS is_negative_sale,
         CAST(t.ticket_price AS VARCHAR) AS ticket_price_str,
         abs(t.promotional_tickets_amount) AS promotional_tickets_amount_positive,
         sw.n AS retailer_location_name,
         ow.n AS owning_entity_retailer_name
  FROM typed t
  LEFT JOIN store_winner sw ON sw.k = t.retailer_license_number
  LEFT JOIN owner_winner ow ON ow.k = t.owning_entity_retailer_number
)"""

