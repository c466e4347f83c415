"""Tests that a small upsert into a large table shuffles only rows that may have changed."""

import pytest

from lanternway.operators.merge import upsert, upsert_unique
from tests.builders import make_df, collect_sorted
from tests.comparing import sum_shuffle_metric


@pytest.mark.parametrize("words, most_shuffled", [(1, 1000), (2**21, 20)])
def test_upsert_avoids_shuffling_unaffected_rows(
    spark, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr("lanternway.operators.joins.BITMAP_WORDS", words)
    target_df = spark.range(5000).selectExpr("nullif(id, 0) AS k", "1 AS a", "1 AS b")
    source_df = make_df(
        spark, "k BIGINT, a INT, b INT", [(None, 2, 2), (7, 2, None), (-1, 2, 2)]
    )
    merged_df = upsert_unique(target_df, source_df, ["k"], update_columns=["b"])
    assert sum_shuffle_metric(merged_df) < most_shuffled
    assert collect_sorted(merged_df) == collect_sorted(
        upsert(target_df, source_df, ["k"], ["b"])
    )
