"""County-to-region lookup.

The lookup ships as a text resource (``county_regions.txt``) so the mapping
can be reviewed and replaced without touching code. ``county_region`` compiles
it into one CASE expression of hashed IN-set tests, so the lookup costs a few
hash probes per row and needs no join.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_REGION = "Unknown"


@lru_cache(maxsize=1)
def default_region_counties() -> dict[str, tuple[str, ...]]:
    """Region name -> tuple of lower-case county names, in file order."""
    text = resources.files(__package__).joinpath("county_regions.txt").read_text("utf-8")
    regions: dict[str, tuple[str, ...]] = {}
    for line in text.splitlines():
        line = line.strip()
        if not line or line.startswith("#"):
            continue
        region, counties = line.split(":", 1)
        regions[region.strip()] = tuple(c.strip() for c in counties.split(","))
    return regions


def county_to_region_map(mapping: dict[str, tuple[str, ...]] | None = None) -> dict[str, str]:
    """Flattened county -> region dictionary."""
    mapping = mapping or default_region_counties()
    return {county: region for region, counties in mapping.items() for county in counties}


def spaceless(mapping: dict[str, tuple[str, ...]] | None = None) -> dict[str, tuple[str, ...]]:
    """The lookup with every space removed from the county names ('deaf smith' -> 'deafsmith')."""
    mapping = mapping or default_region_counties()
    return {region: tuple(c.replace(" ", "") for c in counties) for region, counties in mapping.items()}


def county_region(county: Column | str, mapping: dict[str, tuple[str, ...]] | None = None,
                  default: str | None = UNKNOWN_REGION, normalize=None) -> Column:
    """Region of a county. By default the county is lower-cased but not trimmed.

    ``normalize`` may replace the lower-casing with another Column -> Column
    function (for example trimming and dropping a ' county' suffix).
    """
    mapping = mapping or default_region_counties()
    c = F.col(county) if isinstance(county, str) else county
    key = normalize(c) if normalize else F.lower(c)
    expr = None
    for region, counties in mapping.items():
        cond = key.isin(list(counties))
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return expr.otherwise(F.lit(default).cast("string"))
