"""Declared schemas of the raw inputs, in file column order.

Reading with a declared schema pins the column types (no inference pass and
no type drift between extracts) while Parquet still prunes columns and
pushes filters down to the scan.
"""

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

TICKET_SALES = T.StructType([
    T.StructField("fiscal_year", I),
    T.StructField("fiscal_month", I),
    T.StructField("calendar_year", I),
    T.StructField("calendar_month", I),
    T.StructField("calendar_month_name_and_number", S),
    T.StructField("month_ending_date", S),
    T.StructField("retailer_license_number", L),
    T.StructField("retailer_location_name", S),
    T.StructField("retailer_number_and_location_name", S),
    T.StructField("retailer_location_address_1", S),
    T.StructField("retailer_location_address_2", S),
    T.StructField("retailer_location_city", S),
    T.StructField("retailer_location_state", S),
    T.StructField("retailer_location_zip_code", S),
    T.StructField("retailer_location_zip_code_4", S),
    T.StructField("retailer_location_county", S),
    T.StructField("owning_entity_retailer_number", L),
    T.StructField("owning_entity_retailer_name", S),
    T.StructField("owning_entity_chain_head_number_and_name", S),
    T.StructField("game_category", S),
    T.StructField("ticket_price", S),
    T.StructField("gross_ticket_sales_amount", S),
    T.StructField("promotional_tickets_amount", S),
    T.StructField("cancelled_tickets_amount", S),
    T.StructField("ticket_returns_amount", S),
    T.StructField("net_ticket_sales_amount", S),
    T.StructField("loaded_at", T.TimestampType()),
])

RETAILERS = T.StructType([
    T.StructField("retailer_license_number", L),
    T.StructField("retailer_location_name", S),
    T.StructField("retailer_location_address_1", S),
    T.StructField("retailer_location_city", S),
    T.StructField("retailer_location_county", S),
    T.StructField("retailer_location_zip_code", S),
    T.StructField("owning_entity_retailer_number", L),
    T.StructField("owning_entity_retailer_name", S),
    T.StructField("license_status", S),
    T.StructField("licensed_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

ZIP_POPULATION = T.StructType([
    T.StructField("retailer_location_zip_code", S),
    T.StructField("population", S),
])

DRAWS = T.StructType([
    T.StructField("draw_id", L),
    T.StructField("game_category", S),
    T.StructField("draw_date", T.DateType()),
    T.StructField("draw_slot", S),
    T.StructField("winning_numbers", T.ArrayType(I)),
    T.StructField("bonus_number", I),
    T.StructField("jackpot_amount", T.DecimalType(20, 2)),
    T.StructField("prize_amount", T.DecimalType(20, 2)),
    T.StructField("winners", L),
    T.StructField("published_at", T.TimestampType()),
])

BY_NAME = {
    "ticket_sales": TICKET_SALES,
    "retailers": RETAILERS,
    "zip_population": ZIP_POPULATION,
    "draws": DRAWS,
}

# Raw sales columns that take part in duplicate removal and are then dropped
# from the curated table (calendar labels, secondary address, state, ZIP+4
# and the two combined number-and-name labels). The ZIP+4 and chain-head
# labels are listed both as the Parquet extracts name them and as CSV
# headers normalise ("Retailer Location Zip Code +4",
# "Owning Entity/Chain Head Number and Name"); absent names are ignored.
CURATION_DROPPED = (
    "calendar_year",
    "calendar_month",
    "calendar_month_name_and_number",
    "retailer_location_address_2",
    "retailer_location_state",
    "retailer_location_zip_code_4",
    "retailer_location_zip_code_+4",
    "retailer_number_and_location_name",
    "owning_entity_chain_head_number_and_name",
    "owning_entity/chain_head_number_and_name",
)
