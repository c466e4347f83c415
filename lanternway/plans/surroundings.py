"""Accident metrics within a bounding box around any point.

The box is pushed down to the scans as range predicates on both coordinates. Stored accidents and
pedestrians are sorted along a Hilbert curve, so Parquet statistics prune nearly all their pages.
"""

from pyspark.sql import DataFrame

from lanternway.functions.geo import Box
from lanternway.functions.sql import to_named_columns
from lanternway.operators.joins import adaptive_skew_join
from lanternway.operators.spatial import POINT_COLUMNS
from lanternway.plans.columns import CASUALTIES
from lanternway.plans.facts import Facts

_SITE_MONTH_KEY = (*POINT_COLUMNS, "accident_yearmonth")
_METRICS = ("accidents", "deaths", "injuries", "pedestrian_accidents")
_METRIC_SUMS = {name: f"sum({name})" for name in _METRICS}


def aggregate_site_months(facts: Facts, pedestrians: DataFrame, box: Box) -> DataFrame:
    """Aggregate accident metrics per exact coordinate and month within a bounding box."""
    accidents = facts.accidents(*_SITE_MONTH_KEY, *CASUALTIES).filter(box.holds())
    pedestrian_accidents = (
        pedestrians.filter(box.holds())
        .select(*_SITE_MONTH_KEY, "accident_id")
        .distinct()
    )
    metric_rows = accidents.selectExpr(*_SITE_MONTH_KEY, "1", *CASUALTIES, "0").union(
        pedestrian_accidents.selectExpr(*_SITE_MONTH_KEY, "0", "0", "0", "1")
    )
    return (
        metric_rows.toDF(*_SITE_MONTH_KEY, *_METRICS)
        .groupBy(*_SITE_MONTH_KEY)
        .agg(*to_named_columns(**_METRIC_SUMS))
    )


def find_recurring_sites(site_months: DataFrame, min_accidents: int = 3) -> DataFrame:
    """Find hotspots in `aggregate_site_months` output: sites with at least `min_accidents` in total."""
    totals = site_months.groupBy(*POINT_COLUMNS).agg(
        *to_named_columns(accidents="sum(accidents)")
    )
    return totals.filter(f"accidents >= {min_accidents}")


def compute_monthly_trend(site_months: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Roll up `aggregate_site_months` output by month, adding the count of accidents at hotspots."""
    flagged = adaptive_skew_join(
        site_months,
        hotspots.selectExpr(*POINT_COLUMNS, "true AS recurs"),
        POINT_COLUMNS,
        "left",
    )
    return flagged.groupBy("accident_yearmonth").agg(
        *to_named_columns(
            **_METRIC_SUMS, hotspot_accidents="sum(IF(recurs, accidents, 0))"
        )
    )
