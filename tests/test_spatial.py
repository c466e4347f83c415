"""Tests comparing grid-based spatial joins with brute-force pairwise results."""

import math
import random
from decimal import Decimal
from itertools import combinations

import pytest

from lanternway.operators.components import connected_components
from lanternway.operators.intervals import find_interval_edges
from lanternway.operators.joins import BROADCAST_BYTES_SETTING
from lanternway.operators.spatial import (
    BBOX_COLUMNS,
    find_overlap_edges,
    points_in_boxes,
    find_proximity_edges,
)
from lanternway.plans import proximity
from tests.builders import make_df, collect_sorted
from tests.comparing import reference_connected_components, settings

BOXES_SCHEMA = "box INT, " + ", ".join(
    f"{column} DECIMAL(10,6)" for column in BBOX_COLUMNS
)
POINTS_SCHEMA = "latitude DECIMAL(10,6), longitude DECIMAL(10,6)"
MARKETS_SCHEMA = (
    "market_lat DECIMAL(10,6), market_lon DECIMAL(10,6), market_name STRING"
)


def degrees(millionths):
    return Decimal(millionths).scaleb(-6)


def generate_random_boxes(rng, count, sizes):
    """Yield boxes on both sides of the equator, grid-aligned so their boundaries often touch."""
    for box_id in range(count):
        south, west = (rng.randrange(-60, 60) * 1000 for _ in range(2))
        height, width = rng.choices(sizes, k=2)
        yield box_id, *map(degrees, (south, south + height, west, west + width))


def great_circle_metres(point_a, point_b):
    """Return the great-circle distance in metres, computed from the chord between two points."""

    def to_unit_vector(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
    )


def reference_components(nodes, edges):
    return reference_connected_components([*edges, *((node, node) for node in nodes)])


@pytest.mark.parametrize(
    "broadcast_bytes", ["0", "1000000"], ids=["salted", "broadcast"]
)
def test_points_in_boxes_of_any_size(spark, broadcast_bytes):
    rng = random.Random(1)
    boxes = list(
        generate_random_boxes(rng, 80, [-1000, 0, 3000, 16_000, 90_000, 80_000_000])
    )
    points = [
        tuple(degrees(rng.randrange(-60, 60) * 1000) for _ in range(2))
        for _ in range(400)
    ]
    points += [points[0]] * 200
    expected = sorted(
        (box_id, lat, lon)
        for box_id, south, north, west, east in boxes
        for lat, lon in points
        if south <= lat <= north and west <= lon <= east
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        points_df = make_df(spark, POINTS_SCHEMA, [*points, (None, Decimal(0))])
        pairs_df = points_in_boxes(points_df, make_df(spark, BOXES_SCHEMA, boxes))
        assert collect_sorted(pairs_df, "box", "latitude", "longitude") == expected


def test_box_join_bounds_are_inclusive_at_microdegree_precision(spark):
    markets_df = make_df(spark, MARKETS_SCHEMA, [(Decimal(25), Decimal(121), "甲")])
    points = [
        (degrees(25_000_000 + offset), Decimal(121))
        for offset in (-27_028, -27_027, 27_027, 27_028)
    ]
    matched_df = proximity.join_within_box(
        make_df(spark, POINTS_SCHEMA, points), markets_df
    )
    assert collect_sorted(matched_df, "latitude", "longitude") == points[1:3]


def test_radius_join_does_not_clip_longitude_range(spark):
    rng = random.Random(2)
    centre = (Decimal(25), Decimal("121.5"))
    points = {
        tuple(coord + degrees(rng.randrange(-32_000, 32_000)) for coord in centre)
        for _ in range(3000)
    }
    markets_df = make_df(
        spark,
        MARKETS_SCHEMA,
        [(*centre, "甲"), (Decimal("121.5"), Decimal(25), "swapped")],
    )
    matched_points = collect_sorted(
        proximity.within_radius(
            make_df(spark, POINTS_SCHEMA, points), markets_df, 3000
        ),
        "latitude",
        "longitude",
    )
    assert matched_points == sorted(
        point for point in points if great_circle_metres(point, centre) <= 3000
    )
    assert max(lon for _, lon in matched_points) - centre[1] > Decimal(3) / 111


@pytest.mark.parametrize("radius", [499, 3001])
def test_out_of_range_radius_raises(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        proximity.within_radius(
            make_df(spark, POINTS_SCHEMA, []),
            make_df(spark, MARKETS_SCHEMA, []),
            radius,
        )


@pytest.mark.parametrize(
    "sizes", [[-1000, 0, 2000, 3000, 5000], [0, 0, 0, 0, 1000, 1000, 50_000]]
)
def test_overlap_components_match_brute_force(spark, sizes):
    boxes = list(generate_random_boxes(random.Random(3), 600, sizes))
    overlaps = [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if max(a[1], b[1]) <= min(a[2], b[2]) and max(a[3], b[3]) <= min(a[4], b[4])
    ]
    edges = collect_sorted(
        find_overlap_edges(make_df(spark, BOXES_SCHEMA, boxes), ["box"]),
        "a.box",
        "b.box",
    )
    assert reference_components(range(600), edges) == reference_components(
        range(600), overlaps
    )


def test_edge_count_is_linear_for_heavily_overlapping_boxes(spark):
    rng = random.Random(4)
    boxes = [
        (
            box_id,
            *(degrees(bound + rng.randrange(300)) for bound in (0, 5000, 2000, 7000)),
        )
        for box_id in range(5000)
    ]
    edges = collect_sorted(
        find_overlap_edges(make_df(spark, BOXES_SCHEMA, boxes), ["box"]),
        "a.box",
        "b.box",
    )
    assert set(reference_components(range(5000), edges).values()) == {0}
    assert len(edges) < 3 * len(boxes)


def test_proximity_components_match_brute_force(spark):
    rng = random.Random(5)
    points = {
        (
            degrees(25_900_000 + rng.randrange(span)),
            degrees(121_000_000 + rng.randrange(span)),
        )
        for span in [7000] * 250 + [30] * 250
    }
    nearby_pairs = [
        pair for pair in combinations(points, 2) if great_circle_metres(*pair) <= 50
    ]
    edges = collect_sorted(
        find_proximity_edges(make_df(spark, POINTS_SCHEMA, points), 50, max_latitude=26)
    )
    expected = reference_components(points, nearby_pairs)
    assert (
        reference_components(points, [(tuple(a), tuple(b)) for a, b in edges])
        == expected
    )
    assert 5 < len(set(expected.values())) < 200


def test_radius_join_matches_points_near_pole(spark):
    markets_df = make_df(
        spark, MARKETS_SCHEMA, [(Decimal("89.5"), Decimal(0), "北"), (25, 121, "甲")]
    )
    points_df = make_df(
        spark, POINTS_SCHEMA, [(Decimal("89.5"), lon) for lon in (-3, 0, 3, 4)]
    )
    matched_df = proximity.within_radius(points_df, markets_df, 3000)
    assert collect_sorted(matched_df, "market_name", "longitude") == [
        ("北", -3),
        ("北", 0),
        ("北", 3),
    ]


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_edge_count_is_linear_for_diagonal_box_chain(spark, count):
    boxes = [(i, *map(degrees, (7 * i, 7 * i + 4000) * 2)) for i in range(count)]
    edges_df = find_overlap_edges(make_df(spark, BOXES_SCHEMA, boxes), ["box"])
    assert edges_df.count() < 2 * count
    assert collect_sorted(
        connected_components(edges_df).groupBy("root.box").count()
    ) == [(0, count - 1)]


@pytest.mark.parametrize("gap, zones", [(0, 1), (1, 2)])
def test_parallel_diagonal_box_chains_form_one_zone_only_if_touching(spark, gap, zones):
    corners = [(offset, offset) for offset in range(0, 3000, 10)]
    corners += [(south + 1000 + gap, west - 1000) for south, west in corners]
    boxes = [
        (i, *map(degrees, (south, south + 1000, west, west + 1000)))
        for i, (south, west) in enumerate(corners)
    ]
    edges = collect_sorted(
        find_overlap_edges(make_df(spark, BOXES_SCHEMA, boxes), ["box"]),
        "a.box",
        "b.box",
    )
    assert len(set(reference_components(range(len(boxes)), edges).values())) == zones


@pytest.mark.parametrize("count", [2_000, 20_000])
def test_edge_count_is_linear_for_dense_points(spark, count):
    offsets = (
        divmod(index, 600) for index in random.Random(6).sample(range(600**2), count)
    )
    points = [
        (degrees(25_000_000 + dlat), degrees(121_000_000 + dlon))
        for dlat, dlon in offsets
    ]
    edges_df = find_proximity_edges(
        make_df(spark, POINTS_SCHEMA, points), 50, max_latitude=26
    )
    assert edges_df.count() < count + 100
    assert collect_sorted(
        connected_components(edges_df).groupBy("root").count(), "count"
    ) == [(count - 1,)]


def test_edge_count_is_linear_for_crossing_strips(spark):
    spans = [((10 * i, 10 * i + 3), (0, 10_000)) for i in range(1000)]
    box_bounds = [
        lat_span + lon_span
        for pair in spans
        for lat_span, lon_span in (pair, pair[::-1])
    ]
    strips = [(i, *map(degrees, bounds)) for i, bounds in enumerate(box_bounds)]
    edges = collect_sorted(
        find_overlap_edges(make_df(spark, BOXES_SCHEMA, strips), ["box"]),
        "a.box",
        "b.box",
    )
    assert set(reference_components(range(2000), edges).values()) == {0}
    assert len(edges) < 3 * len(strips)


def test_narrow_boxes_connect_only_if_touching_at_microdegree_precision(spark):
    rng, box_bounds = random.Random(7), []
    for _ in range(900):
        south = rng.randrange(-150, 150)
        west = rng.randrange(-150, 150)
        height, width = rng.sample([rng.randrange(2), rng.randrange(40)], 2)
        box_bounds.append((south, south + height, west, west + width))
    overlaps = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(enumerate(box_bounds), 2)
        if max(a[0], b[0]) <= min(a[1], b[1]) and max(a[2], b[2]) <= min(a[3], b[3])
    ]
    boxes = [(i, *map(degrees, bounds)) for i, bounds in enumerate(box_bounds)]
    boxes += [*boxes[:50], (900, None, *boxes[0][2:])]
    edges = collect_sorted(
        find_overlap_edges(make_df(spark, BOXES_SCHEMA, boxes), ["box"]),
        "a.box",
        "b.box",
    )
    expected = reference_components(range(901), overlaps)
    assert reference_components(range(901), edges) == expected
    assert 20 < len(set(expected.values())) < 500
    assert find_overlap_edges(make_df(spark, BOXES_SCHEMA, []), ["box"]).isEmpty()


def test_interval_sweep_connects_skewed_track_across_partitions(spark):
    rng, intervals = random.Random(8), []
    for node in range(700):
        low = rng.randrange(-1500, 1500)
        length = rng.choice([*[0, 1, 4, 9] * 15, 250])
        intervals.append(
            (rng.choice([0, 0, 0, 1]), low, low + length, node, node % 3 == 0)
        )
    intervals += [(0, 7, 7, node, False) for node in range(700, 1000)]
    overlaps = [
        (a[3], b[3])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2]) and (a[4] or b[4])
    ]
    intervals_df = make_df(
        spark, "track INT, low INT, high INT, node INT, is_hub BOOLEAN", intervals
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partitions_conf):
        edges = collect_sorted(find_interval_edges(intervals_df))
    assert reference_components(range(1000), edges) == reference_components(
        range(1000), overlaps
    )
    assert len(edges) <= 2 * len(intervals)
