"""Builders for small raw tables used by the tests."""

from __future__ import annotations

import datetime as dt

from lottomart.sources.schemas import DRAWS, TICKET_SALES, ZIP_POPULATION

# Made-up sales row: a store selling scratch tickets in September 2020.
BASE_SALE = {
    "fiscal_year": 2021, "fiscal_month": 1, "calendar_year": 2020, "calendar_month": 9,
    "calendar_month_name_and_number": "09 - September", "month_ending_date": "09/30/2020",
    "retailer_license_number": 100, "retailer_location_name": "Corner Store",
    "retailer_number_and_location_name": "100 - Corner Store",
    "retailer_location_address_1": "1 Main St", "retailer_location_address_2": None,
    "retailer_location_city": "Springfield", "retailer_location_state": "TX",
    "retailer_location_zip_code": "75001", "retailer_location_zip_code_4": None,
    "retailer_location_county": "Dallas", "owning_entity_retailer_number": 100,
    "owning_entity_retailer_name": "Corner Store LLC",
    "owning_entity_chain_head_number_and_name": "100 - Corner Store LLC",
    "game_category": "Scratch", "ticket_price": "5",
    "gross_ticket_sales_amount": "100.00", "promotional_tickets_amount": "0.00",
    "cancelled_tickets_amount": "0.00", "ticket_returns_amount": "0.00",
    "net_ticket_sales_amount": "100.00",
    "loaded_at": dt.datetime(2020, 10, 5, 12, 0, tzinfo=dt.timezone.utc),
}


def sales(spark, *changes: dict):
    """A ticket_sales frame with one row per ``changes`` dict applied to the base row."""
    names = [f.name for f in TICKET_SALES.fields]
    data = [tuple({**BASE_SALE, **c}[n] for n in names) for c in changes]
    return spark.createDataFrame(data, TICKET_SALES)


def population(spark, *pairs):
    return spark.createDataFrame(list(pairs), ZIP_POPULATION)


def draws(spark, *rows: dict):
    base = {"draw_id": 1, "game_category": "Pick 3", "draw_date": dt.date(2020, 1, 6), "draw_slot": None,
            "winning_numbers": [1, 2, 3], "bonus_number": None, "jackpot_amount": None,
            "prize_amount": None, "winners": None,
            "published_at": dt.datetime(2020, 1, 6, 22, 0, tzinfo=dt.timezone.utc)}
    names = [f.name for f in DRAWS.fields]
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], DRAWS)
