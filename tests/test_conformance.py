"""Tests that column conformance checks avoid a full shuffle."""

from lanternway.plans.quality import check_column_conformance
from tests.builders import HEADERS, make_landed_df, make_party_row, collect_sorted
from tests.comparing import sum_shuffle_metric


def test_conformance_shuffles_only_duplicates_and_counts_them_once(spark):
    rows = [make_party_row(i, gender="男") for i in range(5000)] + [
        make_party_row(5000, gender=" 123456")
    ] * 3
    inputs = make_landed_df(spark, "accident_rows", rows).coalesce(2), make_landed_df(
        spark, "csv_headers", HEADERS
    )
    report_df = check_column_conformance(*inputs)
    assert sum_shuffle_metric(report_df, "dataSize") < 50 * len(rows)
    assert ("gender", 5, 5001, 0, 1, 6, 1) in collect_sorted(report_df)
