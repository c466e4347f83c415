"""Run the end-to-end refresh, from new downloads to published datasets."""

from pyspark.sql import DataFrame

from lanternway.jobs.accidents import refresh
from lanternway.jobs.maintenance import PublishedData
from lanternway.plans.proximity import compare_masters
from lanternway.storage.warehouse import Warehouse


def run_refresh_cycle(
    warehouse: Warehouse,
    downloads: DataFrame,
    csv_headers: DataFrame,
    marts_location: str,
    risk_location: str,
) -> DataFrame:
    """Refresh the warehouse, republish marts and dashboard data, and return the changes per city.

    Only changed months are republished. Every stage is safe to rerun, and a failed stage leaves its
    last published output in place.
    """
    published = PublishedData(warehouse.spark, marts_location, risk_location)
    master = published.risk.master
    before_df = master.read() if master.current().number else None
    published.refresh(
        warehouse, refresh(warehouse, downloads, csv_headers), allow_empty=False
    )
    after_df = master.read()
    return compare_masters(
        after_df.limit(0) if before_df is None else before_df, after_df
    )
