"""Inline the small, static city lookup table as SQL expressions to avoid a join."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from lanternway.functions.sql import literal, recode
from lanternway.operators.fetch import collect_small


@dataclass(frozen=True)
class CityRegions:
    """Lookup of each city's `sort_order` and its region under three different grouping schemes."""

    rows: Sequence[Row] = ()

    @classmethod
    def from_table(cls, city_regions: DataFrame) -> "CityRegions":
        return cls(sorted(collect_small(city_regions, "city regions", limit=1000)))

    def lookup(self, city: str, attribute: str) -> str:
        """Return SQL that looks up a city's attribute by exact name, or null for an unknown city."""
        return recode(city, {row["city"]: row[attribute] for row in self.rows}, "NULL")

    def leftmost_city(self, address: str) -> str:
        """Return SQL that extracts the first city name in `address`, or null if there is none."""
        longest_first = sorted(
            (row["city"] for row in self.rows), key=len, reverse=True
        )
        city_pattern = "|".join(map(re.escape, longest_first))
        return f"nullif(regexp_extract({address}, {literal(city_pattern)}, 0), '')"
