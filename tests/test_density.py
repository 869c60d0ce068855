"""Retailer density per county: ZIP-to-county votes, population sums and store counts."""

import pytest

from lottomart.plans.quality import county_density

CURRENT = "retailer_license_number string, fiscal_year int, retailer_location_county string, retailer_location_zip_code string"
POPULATION = "retailer_location_zip_code string, population string"


def test_county_density_by_hand(spark):
    current = spark.createDataFrame([
        ("L1", 2020, " Alpha County", "10001-1234"),
        ("L1", 2020, "alpha", "10001"),
        ("L2", 2020, "Beta", "10001"),
        ("L3", 2020, "Beta", "20002"),
        ("L4", 2020, "Alpha", "20002"),
        ("L2", 2021, "Beta", "20002"),
        ("L7", 2020, "ALPHA", "40004"),
        ("L8", 2020, "Delta", "40004"),
        ("L5", 2021, "Gamma", None),
        ("L6", 2021, None, "30003"),
        (None, 2020, "Alpha", "10001"),
    ], CURRENT)
    population = spark.createDataFrame([
        ("10001", "1,000"), ("10001", "abc"), ("20002.0", "500"), ("20002", "700"),
        ("30003", "9"), ("40004", "2,000"), (None, "5"),
    ], POPULATION)
    got = {(r.county, r.fiscal_year): (r.stores, r.population, r.stores_per_10k)
           for r in county_density(current, population).collect()}
    # 10001 votes alpha 2 : beta 1; 20002 beta 2 : alpha 1; 40004 ties and goes to the smaller name.
    expected = {
        ("alpha", 2020): (3, 3000, 10.0),
        ("beta", 2020): (2, 700, 2 / 700 * 10000),
        ("beta", 2021): (1, 700, 1 / 700 * 10000),
        ("delta", 2020): (1, None, None),
        ("gamma", 2021): (1, None, None),
    }
    assert got.keys() == expected.keys()
    for key, (stores, pop, density) in expected.items():
        assert got[key][:2] == (stores, pop), key
        assert got[key][2] == (None if density is None else pytest.approx(density)), key


def test_county_density_brute_force_on_tables(spark, odd_dir):
    from lottomart.plans import current as current_plan
    from lottomart.plans import quality
    from lottomart.sources import tables

    cur = current_plan.current_sales(spark, odd_dir)
    pop = tables.zip_population(spark, odd_dir)
    got = {(r.county, r.fiscal_year): (r.stores, r.population)
           for r in county_density(cur, pop).collect()}

    rows = [r for r in cur.select("retailer_license_number", "fiscal_year", "retailer_location_county",
                                  "retailer_location_zip_code").collect()
            if r[0] is not None]

    def county(text):
        if text is None:
            return None
        t = text.strip().lower()
        return t[:-len(" county")] if t.endswith(" county") else t

    def zip5(text):
        t = None if text is None else text.strip()
        return t[:5] if t else None

    votes: dict = {}
    for r in rows:
        c, z = county(r[2]), zip5(r[3])
        if c is not None and z is not None:
            votes.setdefault(z, {}).setdefault(c, 0)
            votes[z][c] += 1
    zip_county = {z: min(cs, key=lambda c: (-cs[c], c)) for z, cs in votes.items()}
    zip_pop: dict = {}
    for r in quality.clean_population_dimension(pop).collect():
        z = zip5(r.zip)
        if r.population is not None:
            prior = zip_pop.get(z)
            zip_pop[z] = r.population if prior is None else max(prior, r.population)
        else:
            zip_pop.setdefault(z, None)
    county_pop: dict = {}
    for z, c in zip_county.items():
        if z in zip_pop:
            p = zip_pop[z]
            if p is not None:
                county_pop[c] = (county_pop.get(c) or 0) + p
            else:
                county_pop.setdefault(c, None)
    stores: dict = {}
    for r in rows:
        c = county(r[2])
        if c is not None:
            stores.setdefault((c, r[1]), set()).add(r[0])
    expected = {k: (len(v), county_pop.get(k[0])) for k, v in stores.items()}
    assert got == expected
