"""Tests for ad hoc warehouse SQL queries, using synthetic accidents."""

from lanternway.jobs.accidents import load_rows
from lanternway.storage.warehouse import Warehouse
from tests.builders import make_landed_df, make_party_row, collect_sorted
from tests.comparing import settings, sum_shuffle_metric


def test_bucketed_fact_tables_join_without_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    rows = [make_party_row(i, accident_time=str(i), age=str(i)) for i in range(20)]
    load_rows(warehouse, make_landed_df(spark, "accident_rows", rows))
    query = "SELECT second(accident_at), age FROM fact_accident JOIN fact_party USING (accident_id)"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sum_shuffle_metric(warehouse.sql(query)) == 0
        assert collect_sorted(warehouse.sql(query)) == [(i, i) for i in range(20)]
