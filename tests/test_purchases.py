"""Launch uptake on a hand-worked case: four stores, one old game, one that spreads, one that never does."""

from datetime import date

from lottomart.plans.purchases import bought_together, launch_uptake, new_game_effects


def test_launch_uptake(spark):
    rows = [("2024-09-30 23:59:59", s, "Old") for s in (1, 2, 3, 4)]
    rows += [("2024-10-01 00:00:00", s, None) for s in (1, 2, 3, 4)] + [("2024-10-05 10:00:00", 1, "New"), ("2024-10-06 10:00:00", 1, "New")]
    rows += [("2024-12-31 12:00:00", s, "New") for s in (1, 2)] + [("2024-12-02 12:00:00", s, "Old") for s in (3, 4)]
    rows += [("2024-12-03 12:00:00", 4, "Rare"), ("2024-08-01 00:00:00", None, "Rare")]
    table = spark.createDataFrame(rows, "t string, retailer_license_number long, game_category string").selectExpr(
        "CAST(t AS timestamp) AS purchased_at", "retailer_license_number", "game_category")
    assert {tuple(r) for r in launch_uptake(table).collect()} == {
        ("Old", date(2024, 9, 1), date(2024, 9, 1), 0, False),
        ("New", date(2024, 10, 1), date(2024, 12, 1), 2, True),
        ("Rare", date(2024, 12, 1), None, None, True)}


def test_bought_together(spark):
    rows = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "B"), (3, "A"), (4, "C"), (4, None), (None, "A"), (5, None)]
    table = spark.createDataFrame(rows, "purchase_id long, game_category string")
    got = {(r.antecedent, r.consequent): (r.purchases, r.support, round(r.confidence, 4), round(r.lift, 4)) for r in bought_together(table).collect()}
    assert got == {("A", "B"): (2, 0.5, 0.6667, 1.3333), ("B", "A"): (2, 0.5, 1.0, 1.3333)}


def test_new_game_effect(spark):
    """Store 1 takes up the new game in the fourth month and then sells half as many tickets of the old one; stores 2 and 3 never do."""
    rows = [(m, s, "Old", 4 if m <= 3 else 2 if s == 1 else 8) for m in range(1, 7) for s in (1, 2, 3)]
    rows += [(4, 1, "New", 5), (1, 4, "Old", 100), (4, 4, "New", 1)]  # store 4 doesn't sell in every month
    lines = spark.createDataFrame([(i, 1, *row) for i, row in enumerate(rows)] + [(0, 1, *rows[0])],
                                  "purchase_id long, line_number int, m int, retailer_license_number long, game_category string, quantity int")
    table = lines.selectExpr("*", "CAST(make_date(2025, m, 15) AS timestamp) AS purchased_at")
    assert [tuple(r) for r in new_game_effects(table).collect()] == [("New", "Old", 1, 12, 6, 24.0, -0.75)]
