"""Operators recover planted answers on small made-up series, baskets and clusters."""

import datetime as dt
import random

import pytest

from lottomart.operators.baskets import frequent_itemsets, pair_rules
from lottomart.operators.growth import growth, month_index
from lottomart.operators.series import linear_seasonal_forecast
from lottomart.operators.stats import chi_square_upper_tail
from lottomart.plans import segments, trends
from lottomart.plans.current import current_sales


def months(start_year, start_month, n):
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_growth_needs_the_adjacent_period(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 100.0), (dt.date(2020, 2, 1), 150.0),
                                (dt.date(2020, 4, 1), 300.0)], "month date, net double")
    out = {r.month.month: r.growth for r in growth(df, [], month_index("month"), "net").collect()}
    assert out == {1: None, 2: 0.5, 4: None}


def test_linear_forecast(spark):
    ms = months(2017, 1, 36)
    df = spark.createDataFrame([(m, 100.0 + 2 * t) for t, m in enumerate(ms)], "month date, v double")
    out = {r.month: r for r in linear_seasonal_forecast(df, [], "v").collect()}
    assert len(out) == 12
    assert out[dt.date(2020, 1, 1)].forecast == pytest.approx(172.0)
    assert out[dt.date(2020, 1, 1)].trend == pytest.approx(172.0)


def test_seasonal_forecast(spark):
    ms = months(2017, 1, 36)
    rows = [(m, 100.0 + 2 * t + (12.0 if m.month in (1, 12) else 0.0)) for t, m in enumerate(ms)]
    out = {r.month: r.forecast for r in linear_seasonal_forecast(spark.createDataFrame(rows, "month date, v double"), [], "v").collect()}
    assert out[dt.date(2020, 1, 1)] == pytest.approx(184.0, abs=0.01)
    assert out[dt.date(2020, 2, 1)] == pytest.approx(174.0, abs=0.01)


def test_forecast_fills_gaps_with_zero(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 10.0), (dt.date(2020, 3, 1), 10.0)], "month date, v double")
    out = sorted(linear_seasonal_forecast(df, [], "v", horizon=1).collect())
    # Points (0, 10), (1, 0), (2, 10): slope 0, mean 20/3.
    assert out[0].forecast == pytest.approx(20 / 3)


def test_pair_rules_and_itemsets(spark):
    b = spark.createDataFrame([(1, ["A", "B"]), (2, ["A", "B"]), (3, ["A"]), (4, ["C"])], "id int, items array<string>")
    rules = {(r.antecedent, r.consequent): r for r in pair_rules(b, 0.01, 0.1).collect()}
    ab = rules[("A", "B")]
    assert (ab.support, ab.confidence, ab.lift) == pytest.approx((0.5, 2 / 3, 4 / 3))
    sets = {tuple(r["items"]): r for r in frequent_itemsets(b, 0.5).collect()}
    assert set(sets) == {("A",), ("B",), ("A", "B")}
    assert sets[("A", "B")].baskets == 2 and sets[("A",)].support == pytest.approx(0.75)


def test_clusters_recover_separated_groups(spark):
    rng = random.Random(3)
    rows = []
    for g, centre in enumerate([0.0, 1000.0, 5000.0]):
        for i in range(20):
            rows.append((g * 100 + i, centre + rng.random(), centre / 12 + rng.random(), 0.5 * g + 0.01 * rng.random(),
                         12 + 20 * g, 0.01 * g + 0.001 * rng.random(), 0.2 + 0.3 * g + 0.01 * rng.random()))
    feats = spark.createDataFrame(rows, "retailer_license_number long, total_net_sales double, mean_monthly_net double, "
                                        "cv_monthly_net double, active_months long, return_rate double, share_scratch double")
    out = segments.cluster_stores(feats, k=3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.retailer_license_number // 100, set()).add(r.cluster)
    assert by_group == {0: {1}, 1: {2}, 2: {3}}


def test_chi_square_tail(spark):
    df = spark.createDataFrame([(3.841458820694124, 1), (16.918977604620448, 9), (124.342, 100), (0.5, 2), (0.0, 4)],
                               "s double, k int")
    got = [r[0] for r in df.select(chi_square_upper_tail("s", "k")).collect()]
    # The 100-degree critical value is given to three decimals, hence the looser tolerance.
    assert got == pytest.approx([0.05, 0.05, 0.05, 0.7788007830714049, 1.0], rel=1e-4)


def test_trend_line_of_a_perfect_series(spark):
    ms = months(2016, 9, 24)
    cur = spark.createDataFrame([(m, "North Texas", 100 + 2 * t) for t, m in enumerate(ms)],
                                "month date, region string, net_ticket_sales_amount int")
    (row,) = trends.trend_lines(cur, ["region"]).collect()
    assert (row.slope, row.intercept, row.r2, row.n_months) == pytest.approx((2.0, 100.0, 1.0, 24))


def _upper_tail_closed_form(x: float, k: int) -> float:
    """Chi-square upper tail from the closed forms for integer and half-integer shape."""
    import math
    a, y = k / 2, x / 2
    if k % 2 == 0:
        return math.exp(-y) * sum(y ** i / math.factorial(i) for i in range(int(a)))
    total = math.erfc(math.sqrt(y))
    for j in range(1, int(a - 0.5) + 1):
        total += math.exp(-y + (j - 0.5) * math.log(y) - math.lgamma(j + 0.5))
    return total
