"""Tests for compact storage of market-pedestrian pairs, using dense synthetic data."""

from lanternway.jobs.markets import RiskTables
from tests.comparing import count_scanned_rows

WALKERS, MARKETS = 2000, 100


def test_pairs_are_stored_compactly_and_market_lookup_prunes_scan(spark, tmp_path):
    ids_df = spark.range(0, WALKERS * MARKETS, 1, 1)
    pairs_df = ids_df.selectExpr(
        f"id DIV {MARKETS} AS no", f"id % {MARKETS} AS market"
    ).selectExpr(
        "CAST(22 + no % 10 * 0.3 + market * 0.0001 AS DECIMAL(10,6)) AS market_lat",
        "CAST(121.5 AS DECIMAL(10,6)) AS market_lon",
        "md5(string(no)) AS row_hash",
        "md5(string(-no)) AS accident_id",
        "DATE'2024-01-01' AS accident_date",
        "2024 AS accident_year",
        "CAST(22 + no % 10 * 0.3 + no * 0.00001 AS DECIMAL(10,6)) AS latitude",
        "CAST(121.5 + no * 0.00001 AS DECIMAL(10,6)) AS longitude",
        "3000 AS min_radius_m",
    )
    pairs_df = pairs_df.filter("pmod(hash(row_hash, market_lat), 5) > 0")
    tables = RiskTables(spark, str(tmp_path))
    tables.nearby.revise(pairs_df).publish()
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2.5 * pairs_df.count()
    )
    nearby_df = tables.nearby_set("22.3", "121.5")
    assert nearby_df.count() == pairs_df.filter("market_lat = 22.3").count() > 0
    assert count_scanned_rows(nearby_df) < pairs_df.count() / 5
