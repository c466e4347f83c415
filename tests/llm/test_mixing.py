import heapq
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from lanternway.llm.mixing import (
    create_weights_table,
    summarize_mix,
    build_pfair_schedule,
    compute_target_weights,
)
from tests.builders import make_df, collect_sorted
from tests.comparing import settings
from tests.llm.plain import max_share_deviation
from tests.llm.samples import get_query_plan, with_conflicting_columns

SCHEMA = "doc_id BIGINT, source STRING"


def make_corpus(spark, source_sizes):
    return make_df(spark, SCHEMA, enumerate(Counter(source_sizes).elements()))


def earliest_deadline_first(weights, n_slots):
    """Yield `(source, block, release, deadline)` for each slot, using exact arithmetic."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        deadline, name, release = min(
            (math.ceil((block_counts[name] + 1) / share), name, release)
            for name, share in shares.items()
            if (release := math.floor(block_counts[name] / share)) <= slot
        )
        yield name, block_counts[name], release, deadline
        block_counts[name] += 1


def test_schedule_matches_reference_over_many_periods(spark):
    # Sorting by deadline alone would schedule the high-weight source far ahead of the others.
    weights = {"heavy": 10} | {f"light{i}": 1 for i in range(7)} | {"middle": 3}
    docs = make_corpus(spark, {name: 15 * weight for name, weight in weights.items()})
    scheduled = build_pfair_schedule(
        docs, create_weights_table(spark, weights), frame_size=40
    )
    assert collect_sorted(
        scheduled, "slot", "in_mix", "source", "block", "release", "deadline"
    ) == [
        (slot, True, *entry)
        for slot, entry in enumerate(earliest_deadline_first(weights, 300))
    ]


@pytest.mark.parametrize("n_sources, frame_size", [(4, 1), (12, 13), (40, 256)])
def test_schedule_matches_reference_when_blocks_carry_over_frames(
    spark, n_sources, frame_size
):
    rng = random.Random(n_sources)
    weights = {f"s{i}": int(600 ** rng.random()) for i in range(n_sources)}
    weights |= {"heavy": 997, "rare": 1, "scarce": 2}
    scheduled = build_pfair_schedule(
        make_corpus(spark, weights),
        create_weights_table(spark, weights),
        frame_size=frame_size,
    )
    expected = earliest_deadline_first(weights, sum(weights.values()))
    assert collect_sorted(
        scheduled, "slot", "source", "block", "release", "deadline"
    ) == [(slot, *entry) for slot, entry in enumerate(expected)]


def test_long_mix_does_not_drift_from_input_weights(spark):
    weights = {"0": math.pi, "1": math.e, "2": 1e-4, "3": 1e-300}
    docs = spark.range(400_000).selectExpr("id AS doc_id", "string(id % 4) AS source")
    with pytest.raises(ValueError, match="slots for 400000 blocks"):
        build_pfair_schedule(docs, create_weights_table(spark, weights))
    mix = build_pfair_schedule(
        docs, create_weights_table(spark, weights), until="first_spent"
    ).where("in_mix")
    sources = mix.select("position", "source").toPandas().sort_values("position").source
    assert (sources == "0").sum() == 100_000
    for name, weight in weights.items():
        deviation = ((sources == name) - weight / sum(weights.values())).cumsum()
        assert deviation.abs().max() < 1


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    weights = {"a": math.pi, "b": 1.0, "c": 0.37, None: 0.11}
    docs = make_corpus(spark, {"a": 9000, "b": 400, "c": 700, None: 300})
    mix = build_pfair_schedule(
        docs, create_weights_table(spark, weights), block_size=4, until="first_spent"
    )
    rows = collect_sorted(mix.where("in_mix"), "position", "source", "target_weight")
    targets = {source: target for _, source, target in rows}
    total = sum(weights.values())
    assert targets == pytest.approx(
        {name: w / total for name, w in weights.items()}, abs=1e-12
    )
    counts = Counter()
    for expected_position, (position, source, _) in enumerate(rows):
        counts[source] += 1
        assert position == expected_position
        assert all(
            abs(counts[name] - share * (position + 1)) < 4
            for name, share in targets.items()
        )
    assert counts["b"] == 400


def test_upsamples_small_sources_until_all_documents_are_scheduled(spark):
    docs = make_corpus(spark, {"a": 900, "b": 60, "c": 40})
    mix = build_pfair_schedule(docs, compute_target_weights(docs, exponent=0))
    positions, sources, ids, epochs = zip(
        *collect_sorted(mix, "position", "source", "doc_id", "epoch")
    )
    assert positions == tuple(range(2700)) and set(ids) == set(range(1000))
    assert len(set(zip(ids, epochs))) == 2700 and max(epochs) == 900 // 40
    assert max_share_deviation(sources, dict.fromkeys("abc", 1)) < 1


def test_respects_explicit_shares_within_budget(spark):
    docs = make_corpus(spark, {"hot": 900, "b": 64, None: 16})
    weights = compute_target_weights(docs, {"hot": 0.25, "absent": 0.5}, exponent=0.5)
    assert collect_sorted(
        summarize_mix(build_pfair_schedule(docs, weights, until=100))
    ) == [
        (None, 0.25, 16, 0, 25),
        ("b", 0.5, 50, 14, 50),
        ("hot", 0.25, 25, 875, 25),
    ]


def test_maintains_target_shares_with_thousands_of_sources(spark):
    samples = np.random.default_rng(0).lognormal(0, 0.5, 5000).clip(0.5)
    weights = {f"host{i}": weight for i, weight in enumerate(samples)} | {"hot": 2500.0}
    docs = make_corpus(spark, dict.fromkeys(weights, 2) | {"hot": 5000})
    mix = build_pfair_schedule(
        docs, make_df(spark, "source STRING, weight DOUBLE", weights.items())
    )
    positions, sources, ids = zip(*collect_sorted(mix, "position", "source", "doc_id"))
    assert positions == tuple(range(len(positions))) and len(set(ids)) == 15_000
    assert max_share_deviation(sources, weights) < 1.01


def test_schedules_earliest_deadline_first_with_thousands_of_sources(spark):
    weights = {f"host{i}": 1 + i % 3 for i in range(2100)} | {"hot": 997, "warm": 991}
    period = sum(weights.values())
    ready_queue = []
    expected = []
    unreleased = sorted(
        (-(block * period // weight), -(-(block + 1) * period // weight), name, block)
        for name, weight in weights.items()
        for block in range(weight)
    )
    for slot in range(period):
        while unreleased and -unreleased[-1][0] <= slot:
            heapq.heappush(ready_queue, unreleased.pop()[1:])
        expected.append((slot, *heapq.heappop(ready_queue)))
    weights_df = make_df(spark, "source STRING, weight DOUBLE", weights.items())
    scheduled = build_pfair_schedule(make_corpus(spark, weights), weights_df)
    assert collect_sorted(scheduled, "slot", "deadline", "source", "block") == expected


def test_order_depends_on_seed_not_partitioning(spark, capsys):
    docs = make_corpus(spark, {"a": 200, "b": 100})
    weights = create_weights_table(spark, {"a": 2, "b": 1})
    scheduled = build_pfair_schedule(docs, weights)
    expected = collect_sorted(scheduled)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted(build_pfair_schedule(docs.repartition(5), weights))
            == expected
        )
    assert collect_sorted(build_pfair_schedule(docs, weights, seed=1)) != expected
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(scheduled, capsys)
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(1, "a", "x" * 10**6), (2, "a", None), (2, "a", None), (None, "a", "")]
    rows += [(3, "unweighted", ""), (4, "zero", ""), (5, None, "")]
    docs = with_conflicting_columns(make_df(spark, f"{SCHEMA}, text STRING", rows))
    weights = [
        ("a", 1.0),
        ("a", 3.0),
        ("zero", 0.0),
        ("absent", 9.0),
        (None, 1.0),
        ("b", None),
    ]
    scheduled = build_pfair_schedule(
        docs, make_df(spark, "source STRING, weight DOUBLE", weights), until=4
    )
    assert collect_sorted(
        scheduled, "slot", "source", "target_weight", "in_mix", "lot"
    ) == [
        (None, "a", 0.8, False, "extra"),
        (None, "unweighted", 0, False, "extra"),
        (None, "zero", 0, False, "extra"),
        *((slot, "a", 0.8, True, "extra") for slot in range(3)),
        (3, None, 0.2, True, "extra"),
    ]
    assert collect_sorted(scheduled, "doc_id", "source", "text") == collect_sorted(
        docs, "doc_id", "source", "text"
    )


def test_empty_input_returns_empty_output(spark):
    docs = make_corpus(spark, {})
    assert build_pfair_schedule(docs, compute_target_weights(docs)).isEmpty()
