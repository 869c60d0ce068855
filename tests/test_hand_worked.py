"""Reports over a few made-up sales and draws, with every expected value worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from lottomart.functions.parsing import parse_amount
from lottomart.plans import drivers, lifecycle, segments
from lottomart.plans.current import current_sales_of
from rows import sales


def sale(licence, year, month, net="100", owner=None, game="Scratch", price="5", **more):
    return {"retailer_license_number": licence, "owning_entity_retailer_number": owner or licence, "calendar_year": year,
            "calendar_month": month, "net_ticket_sales_amount": net, "gross_ticket_sales_amount": net,
            "game_category": game, "ticket_price": price, **more}


def current(spark, *rows):
    return current_sales_of(sales(spark, *rows))


def found(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_selling_life(spark):
    table = current(spark, sale(1, 2020, 1), sale(1, 2020, 4), sale(1, 2021, 6),  # sold before and in the latest month
                    sale(2, 2020, 7), sale(2, 2021, 6),     # first month exactly 11 months before the latest
                    sale(3, 2020, 8), sale(3, 2021, 6),     # 10 months before
                    sale(4, 2021, 3), sale(4, 2021, 5))     # no sales in the latest month
    assert found(lifecycle.selling_life(table), "retailer_license_number", "active_months", "gap_months", "status") == [
        (1, 3, 15, "active"), (2, 2, 10, "active"), (3, 2, 9, "new"), (4, 2, 1, "lapsed")]


def test_cohorts(spark):
    # September opens a fiscal year: store 1 starts in 2020, stores 2 and 3 in 2021.
    table = current(spark, sale(1, 2020, 8), sale(1, 2021, 9), sale(2, 2020, 9), sale(3, 2021, 8), sale(3, 2021, 9))
    assert found(lifecycle.cohorts(table)) == [
        (2020, 0, 1, 1, 1.0), (2020, 1, 1, 0, 0.0), (2020, 2, 1, 1, 1.0), (2021, 0, 2, 2, 1.0), (2021, 1, 2, 1, 0.5)]


def test_ownership_periods(spark):
    table = current(spark, sale(1, 2020, 1, owner=7), sale(1, 2020, 5, owner=7),          # one period across a gap
                    sale(1, 2020, 6, owner=9), sale(1, 2020, 6, owner=8, price="1"),      # a tie goes to the smaller number
                    sale(1, 2020, 7, owner=7))                                            # back to the first owner
    day = dt.date
    assert found(lifecycle.ownership_periods(table)) == [
        (1, 7, day(2020, 1, 1), day(2020, 5, 1), 2, False), (1, 7, day(2020, 7, 1), day(2020, 7, 1), 1, True),
        (1, 8, day(2020, 6, 1), day(2020, 6, 1), 1, False)]


def test_saved_ownership_history_follows_extracts(spark, tmp_path):
    old = [sale(1, 2020, 1, owner=7), sale(2, 2020, 1)]
    new = [sale(1, 2020, 2, owner=8)]
    path = str(tmp_path / "history")
    lifecycle.save_ownership_history(spark, current(spark, *old), sales(spark, *old), path)
    want = found(lifecycle.ownership_periods(current(spark, *old, *new)))
    for _ in range(2):
        assert found(lifecycle.save_ownership_history(spark, current(spark, *old, *new), sales(spark, *new), path)) == want
    assert len(want) == 3


def test_game_mix(spark):
    table = current(spark, sale(1, 2020, 1, "60"), sale(1, 2020, 1, "40", game="Pick 3"), sale(2, 2020, 1, "1", game="Pick 3"),
                    sale(3, 2020, 1, "50"), sale(3, 2020, 1, "50", game="Pick 3"), sale(3, 2020, 1, "900", game=None),
                    sale(4, 2020, 1, None))
    assert {r[0]: (r[1], r[2]) for r in segments.game_mix(table).collect()} == {
        1: (0.6, "scratch-led"), 2: (0.0, "draw-led"), 3: (0.5, "balanced"), 4: (None, None)}


def test_growth_drivers(spark):
    table = current(spark, sale(1, 2020, 1, "100"), sale(1, 2021, 1, "130"),                             # kept game: +30
                    sale(1, 2020, 1, "20", game="Pick 3"), sale(1, 2021, 1, "5", game="Daily 4"),        # -20 and +5
                    sale(2, 2020, 1, "40"), sale(3, 2021, 1, "70"),                                      # lost and new store
                    sale(None, 2020, 1, "9"), sale(None, 2021, 1, "11"), sale(1, 2023, 1, "1"))          # 2022 is missing
    assert [tuple(map(int, r)) for r in drivers.growth_drivers(table).collect()] == [(2021, 216, 169, 70, -40, 5, -20, 30, 2)]


def test_promotion_effect(spark):
    promoted = {"promotional_tickets_amount": "-3.00"}
    table = current_sales_of(
        sales(spark, sale(1, 2020, 1, "100"), sale(1, 2020, 2, "200"), sale(1, 2020, 3, "180", **promoted),
              sale(2, 2020, 3, "999", **promoted), sale(3, 2020, 3, "999")),  # these two lack months of the other kind
        extra={"promotional_tickets_amount": parse_amount("promotional_tickets_amount")})
    row = drivers.promotion_effect(table).first()
    assert tuple(row)[:-1] == ("Scratch", 1, 1, Decimal(3), Decimal(180), 150.0) and row.lift == pytest.approx(0.2)
