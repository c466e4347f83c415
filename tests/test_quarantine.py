"""Tests for quarantining on an initial load, using synthetic rows with one invalid record."""

from lanternway.jobs.accidents import load_rows
from lanternway.storage import layout, schema
from tests.builders import make_landed_df, make_party_row, collect_sorted


def test_rejected_rows_are_not_reshuffled_on_write(spark, warehouse, monkeypatch):
    rebalance_calls = []
    monkeypatch.setattr(
        layout, "rebalance", lambda df, *keys: rebalance_calls.append(keys) or df
    )
    rows = [make_party_row(1), *[make_party_row(2, latitude="north")] * 3]
    load_rows(warehouse, make_landed_df(spark, "accident_rows", rows))
    rejected_df = warehouse.read(schema.REJECTED_ROWS)
    assert collect_sorted(rejected_df, "position", "reason") == [("2", "bad_latitude")]
    assert rebalance_calls == [] and len(rejected_df.inputFiles()) == 1
