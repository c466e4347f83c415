import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from lanternway.errors import JobError
from lanternway.functions.sql import literal
from lanternway.operators.components import connected_components
from lanternway.operators.fetch import collect_small
from lanternway.operators.joins import bloom_semi_join, semi_join_keys, salted_join
from lanternway.operators.merge import (
    first,
    pick_last,
    deduplicate_by_key,
    update_by_key,
    upsert,
)
from lanternway.operators.ranking import (
    with_row_number,
    with_rank,
    sample_per_group,
    sample_rows,
)
from lanternway.session import get_fallback_root
from tests.builders import make_df, collect_sorted
from tests.comparing import reference_connected_components, settings


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${spark.master} 100% \\u0041 夜市\n"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_deduplicate_preserves_nulls_in_selected_rows(spark):
    df = make_df(
        spark,
        "k STRING, turn INT, a INT, b INT",
        [("x", 2, 20, None), ("x", 1, None, 11), ("x", 1, None, 11), (None, 5, 50, 51)],
    )
    deduplicated_df = deduplicate_by_key(
        df, ["k"], first(["a"], by=["turn"]), pick_last(["b"], by=["turn"])
    )
    assert collect_sorted(deduplicated_df) == [(None, 50, 51), ("x", None, None)]


def test_upsert_overwrites_only_the_update_columns(spark):
    target_df = make_df(spark, "k INT, a INT, b INT", [(1, 1, 1), (2, 2, 2)])
    source_df = make_df(spark, "k INT, a INT, b INT", [(1, 9, None), (3, 3, 3)])
    merged_df = upsert(target_df, source_df, ["k"], ["b"])
    assert collect_sorted(merged_df) == [(1, 1, None), (2, 2, 2), (3, 3, 3)]
    assert collect_sorted(upsert(merged_df, source_df, ["k"], ["b"])) == collect_sorted(
        merged_df
    )


def test_ordered_upsert_is_commutative(spark):
    older_df = make_df(
        spark, "k INT, since INT, a INT, until INT, b INT", [(1, 1, 10, 1, 10)]
    )
    newer_df = make_df(
        spark, "k INT, since INT, a INT, until INT, b INT", [(1, 2, 20, 2, 20)]
    )
    for inputs in ((older_df, newer_df), (newer_df, older_df)):
        merged_df = upsert(
            *inputs, ["k"], ["until", "b"], first_by=["since"], last_by=["until"]
        )
        assert collect_sorted(merged_df) == [(1, 1, 10, 2, 20)]


def test_update_overwrites_matches_including_nulls_without_inserting(spark):
    target_df = make_df(spark, "k INT, a INT, b INT", [(1, 1, 1), (2, 2, 2), (3, 3, 3)])
    updates_df = make_df(
        spark, "k INT, a INT, b INT", [(1, 0, 7), (2, 0, None), (4, 0, 7)]
    )
    assert collect_sorted(update_by_key(target_df, updates_df, ["k"], ["b"])) == [
        (1, 1, 7),
        (2, 2, None),
        (3, 3, 3),
    ]


@pytest.mark.parametrize(
    "key, columns", [([], ["id"]), (["id"], []), (["id"], ["absent"])]
)
def test_update_rejects_empty_or_unknown_columns(spark, key, columns):
    with pytest.raises(ValueError):
        update_by_key(spark.range(1), spark.range(1), key, columns)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 701, 7)) AS k"
    )
    lookup_df = spark.range(900).selectExpr("id % 600 AS k", "id AS match")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = collect_sorted(
            salted_join(skewed_df, lookup_df, ["k"], how, slices=200),
            "*",
            "spark_partition_id()",
        )
    assert [row[:-1] for row in joined_rows] == collect_sorted(
        skewed_df.join(lookup_df, "k", how)
    )
    hot_rows_per_partition = Counter(row[-1] for row in joined_rows if row[0] == 0)
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 3


@pytest.mark.parametrize(
    "words, most", [(2**21, 1010), (4, 20_000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most):
    monkeypatch.setattr("lanternway.operators.joins.BITMAP_WORDS", words)
    df = spark.range(20_000)
    candidates = collect_sorted(bloom_semi_join(df, df.filter("id % 20 = 0"), "-id"))
    assert {(value,) for value in range(0, 20_000, 20)} <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= most


@pytest.mark.parametrize("group", [["g"], []])
def test_distributed_row_number_matches_window_function(spark, group):
    df = spark.range(2000).selectExpr("id", "IF(id % 3 > 0, 0, nullif(id % 5, 4)) AS g")
    window = f"PARTITION BY {'g' if group else 'true'} ORDER BY id DESC"
    numbered_df = with_row_number(df, group, [desc("id")], "n")
    assert collect_sorted(numbered_df) == collect_sorted(
        df, "*", f"row_number() OVER ({window})"
    )


def test_ties_across_partitions_share_rank(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 2 AS g", "greatest(hash(id) % 50, 0) AS v"
    )
    ranked_df = with_rank(df, ["g"], "v", "id", "n")
    assert collect_sorted(ranked_df) == collect_sorted(
        df, "*", "rank() OVER (PARTITION BY g ORDER BY v DESC)"
    )


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_000)
    sample = collect_sorted(sample_rows(df, ["id"], 8000, seed=42))
    assert len(set(sample)) == 8000
    assert (
        max(abs(value / 30_000 - i / 8000) for i, (value,) in enumerate(sample)) < 0.03
    )
    assert (
        collect_sorted(sample_rows(df.repartition(3), ["id"], 8000, seed=42)) == sample
    )
    assert collect_sorted(sample_rows(df, ["id"], 8000, seed=43)) != sample


def test_sample_per_group_caps_only_large_groups(spark):
    df = spark.range(9000).selectExpr("IF(id < 40, 'small', 'large') AS g", "id")
    sample = collect_sorted(sample_per_group(df, ["g"], ["id"], 1500, seed=42))
    assert Counter(group for group, _ in sample) == {"small": 40, "large": 1500}
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted(sample_per_group(df, ["g"], ["id"], 1500, seed=42)) == sample
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node, node + 1) for node in range(150)]
    edges += zip(shuffled_nodes, shuffled_nodes[1:])
    edges += [(2999, node) for node in range(2000, 2300)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    expected = sorted(
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    )
    assert (
        collect_sorted(connected_components(make_df(spark, "a INT, b INT", edges)))
        == expected
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_df(spark, "a INT, b INT", [])).isEmpty()


def test_collect_small_raises_above_row_limit(spark):
    with pytest.raises(JobError, match="at most 10 rows"):
        collect_small(spark.range(11), "numbers", limit=10)


def test_fallback_root_rejects_local_path_on_cluster():
    assert get_fallback_root("file:/w", "local[8]").startswith("file:/w/")
    assert get_fallback_root("hdfs://names/w/", "yarn").startswith("hdfs://names/w/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(JobError, match="spark.checkpoint.dir"):
            get_fallback_root("file:/w", master)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_semi_join_keys_is_exact_with_and_without_broadcast(spark, broadcast_bytes):
    df = spark.range(3000).selectExpr("id % 1000 AS id", "id AS value")
    with settings(spark, {"spark.lanternway.broadcastBytes": broadcast_bytes}):
        matched_df = semi_join_keys(df, spark.range(0, 2000, 7))
    assert collect_sorted(matched_df, "value") == [
        (i,) for i in range(3000) if i % 1000 % 7 == 0
    ]
