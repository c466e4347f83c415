"""Spatial joins, written as equi-joins on grid cells followed by the exact predicate.

Points have `latitude` and `longitude`. Boxes have `south_lat`, `north_lat`, `west_lon` and
`east_lon`, and their bounds are inclusive. Wrapping around the antimeridian is not supported.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame

from lanternway.functions import geo
from lanternway.functions.sql import (
    array_of,
    with_sql_columns,
    to_named_columns,
    recode,
    struct_of,
)
from lanternway.operators.fetch import collect_small, collect_aggregates
from lanternway.operators.intervals import find_interval_edges
from lanternway.operators.joins import (
    SkewSafeLookup,
    bloom_semi_join,
    adaptive_skew_join,
)
from lanternway.operators.reuse import (
    with_pushdown_barrier,
    materialize,
    with_reusable_shuffle,
)

BBOX_COLUMNS = ("south_lat", "north_lat", "west_lon", "east_lon")
POINT_COLUMNS = ("latitude", "longitude")

# Cells at level n are MIN_CELL_DEGREES * 4^n degrees wide.
MIN_CELL_DEGREES = 0.000125
# Maximum number of points, and of boxes, in a tile (a point chunk joined to a box chunk).
TILE_SIDE = 128
PAIRS_PER_TASK = 600_000
_CELL_KEY = ("_level", "_row", "_column")
_IS_INSIDE = "latitude BETWEEN south_lat AND north_lat AND longitude BETWEEN west_lon AND east_lon"
_IS_VALID_BOX = "south_lat <= north_lat AND west_lon <= east_lon"
_BOX_SIZE_SQL = "greatest(north_lat - south_lat, east_lon - west_lon)"
_DISTINCT_LEVELS_SQL = "sort_array(collect_set(_level))"


class BoxGrid:
    """A grid index of bounding boxes that can be reused across joins with point DataFrames.

    If the boxes are known to be about `box_size` degrees wide or less, a single grid level is used.
    Otherwise each box is indexed at a level that matches its size, so an oversized box covers no
    more cells than any other.
    """

    def __init__(self, boxes: DataFrame, box_size: float | None = None):
        boxes_with_level = with_pushdown_barrier(
            boxes.filter(_IS_VALID_BOX),
            _level=_grid_level_sql(box_size or _BOX_SIZE_SQL),
        )
        self._cells = SkewSafeLookup(
            _explode_to_cells(boxes_with_level), _DISTINCT_LEVELS_SQL
        )
        self._levels = self._cells.summary[0] or [0]

    def pair(self, points: DataFrame) -> DataFrame:
        """Join each point to the boxes that contain it.

        A point falls in one cell per level, so the join produces no duplicate pairs.
        """
        point_cells = with_sql_columns(
            with_sql_columns(points, _level=f"explode({array_of(self._levels)})"),
            _row=_cell_index_sql("latitude"),
            _column=_cell_index_sql("longitude"),
        )
        return (
            self._cells.join(point_cells, _CELL_KEY).filter(_IS_INSIDE).drop(*_CELL_KEY)
        )


def points_in_boxes(
    points: DataFrame, boxes: DataFrame, box_size: float | None = None
) -> DataFrame:
    """Join points to the boxes that contain them, using a single-use `BoxGrid`."""
    return BoxGrid(boxes, box_size).pair(points)


def pairs_by_period(
    points: DataFrame, boxes: DataFrame, box_size: float, period: str
) -> DataFrame:
    """Return the `points_in_boxes` pairs in bounded-size partitions of consecutive periods.

    `period` is an integer SQL expression for a point's period. Points and boxes are shuffled as
    tiles and exploded last, so any number of pairs can be written by period without a shuffle.
    """
    level = _grid_level_sql(box_size)
    box_cells = _explode_to_cells(
        with_pushdown_barrier(boxes.filter(_IS_VALID_BOX), _level=level)
    )
    box_chunks = materialize(
        _collect_in_chunks(box_cells, _CELL_KEY, boxes.columns, "_boxes")
    )
    point_cells = with_sql_columns(
        with_sql_columns(points, _level=level, _period=f"coalesce({period}, 0)"),
        _row=_cell_index_sql("latitude"),
        _column=_cell_index_sql("longitude"),
    )
    candidate_points = bloom_semi_join(point_cells, box_chunks, ", ".join(_CELL_KEY))
    point_chunks = _collect_in_chunks(
        candidate_points, ["_period", *_CELL_KEY], points.columns, "_points"
    )
    point_chunks = materialize(point_chunks)
    lookup = SkewSafeLookup(box_chunks)
    tiles = lookup.join(point_chunks, _CELL_KEY)

    candidate_counts = tiles.groupBy("_period").agg(
        *to_named_columns(pairs="sum(_points_size * _boxes_size)")
    )
    period_sizes = dict(sorted(collect_small(candidate_counts, "periods")))
    period_offsets = dict(
        zip(period_sizes, accumulate(period_sizes.values(), initial=0))
    )
    tile_hash = "xxhash64(_row, _column, _points_no, _boxes_no)"
    tile_offset = f"{recode('_period', period_offsets, '0')} + pmod({tile_hash}, {recode('_period', period_sizes, '1')})"
    total_pairs = sum(period_sizes.values())
    partition_size = min(
        total_pairs // points.sparkSession.sparkContext.defaultParallelism + 1,
        PAIRS_PER_TASK,
    )
    partitioned = with_sql_columns(
        tiles, _task=f"int(({tile_offset}) DIV {partition_size})"
    )
    partitioned = partitioned.repartitionById(
        total_pairs // partition_size + 1, "_task"
    )
    if lookup.is_small:
        # The boxes are broadcast to every task, so shuffle only the chunk key and rejoin them.
        chunk_key = [*_CELL_KEY, "_boxes_no"]
        partitioned = lookup.join(partitioned.select(*chunk_key, "_points"), chunk_key)
    pairs = partitioned.selectExpr("_boxes", "inline(_points)").selectExpr(
        "*", "inline(_boxes)"
    )
    return pairs.filter(_IS_INSIDE).drop("_boxes")


def _collect_in_chunks(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """Collect each key's rows into arrays of up to `TILE_SIDE`, with `<name>_no` and `<name>_size`."""
    row_struct = f"struct({', '.join(columns)})"
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(columns)})"
    numbered = with_sql_columns(
        rows, **{f"{name}_no": f"({row_number} - 1) DIV {TILE_SIDE}"}
    )
    aggregates = to_named_columns(
        **{name: f"collect_list({row_struct})", f"{name}_size": "count(*)"}
    )
    return numbered.groupBy(*key, f"{name}_no").agg(*aggregates)


def with_bounding_box(
    centres: DataFrame,
    lat: str,
    lon: str,
    lat_offset: Decimal | str,
    lon_offset: Decimal | str,
) -> DataFrame:
    """Add a bounding box that extends the given offsets, in degrees, from each row's centre."""
    return with_sql_columns(
        centres,
        south_lat=f"{lat} - {lat_offset}",
        north_lat=f"{lat} + {lat_offset}",
        west_lon=f"{lon} - {lon_offset}",
        east_lon=f"{lon} + {lon_offset}",
    )


def find_overlap_edges(boxes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return edges `(a, b)` between box keys with the same connected components as the overlap graph.

    Boxes of similar size that contain the same anchor point form a group and are linked to its
    smallest key. Groups are then connected by a south-to-north sweep over longitude slabs. Box
    pairs are never enumerated, so regardless of shape, each box produces only a few rows for each
    doubling of the maximum width. Box bounds must have at most six decimal places.
    """
    scaled = boxes.filter(_IS_VALID_BOX).selectExpr(
        f"struct({', '.join(key)}) AS a",
        *(f"bigint({bound} * 1000000) AS {bound}" for bound in BBOX_COLUMNS),
    )
    anchor = struct_of(
        lat=_anchor_point_sql(*BBOX_COLUMNS[:2]),
        lon=_anchor_point_sql(*BBOX_COLUMNS[2:]),
    )
    anchored = materialize(with_sql_columns(scaled, _pile=anchor))
    representatives = anchored.groupBy("_pile").agg(*to_named_columns(b="min(a)"))
    grouped_boxes = materialize(
        adaptive_skew_join(anchored, representatives, ["_pile"]).drop("_pile")
    )
    return grouped_boxes.select("a", "b").unionByName(
        find_interval_edges(_to_slab_intervals(grouped_boxes))
    )


def _to_slab_intervals(grouped_boxes: DataFrame) -> DataFrame:
    """Assign each box's latitude interval to the slabs of a segment tree over longitude.

    A box is a hub (`is_hub`) in the few slabs that exactly cover its width, and a non-hub in every
    slab that contains its west edge. Two boxes overlap in longitude if and only if one is a non-hub
    in a slab where the other is a hub.
    """
    (max_level,) = collect_aggregates(
        grouped_boxes, "coalesce(length(bin(max(east_lon - west_lon + 1))) - 1, 0)"
    )
    levels = with_sql_columns(
        with_sql_columns(grouped_boxes, level=f"explode(sequence(0, {max_level}))"),
        start="shiftright(west_lon - 1, level) + 1",
        stop="shiftright(east_lon + 1, level)",
    )
    # Within a box's width, only an unpaired slab at either end is not covered by a parent slab.
    slabs = """stack(3,
        IF(start < stop AND start % 2 <> 0, start, NULL), true,
        IF(start < stop AND stop % 2 <> 0, stop - 1, NULL), true,
        shiftright(west_lon, level), false) AS (slab, is_hub)"""
    box_slabs = levels.selectExpr("*", slabs).filter("slab IS NOT NULL")
    return with_sql_columns(
        box_slabs,
        track="struct(level, slab)",
        low="south_lat",
        high="north_lat",
        node="b",
    )


def find_proximity_edges(
    points: DataFrame, radius_m: float, max_latitude: float
) -> DataFrame:
    """Return edges `(a, b)` that connect distinct points reachable in hops of at most `radius_m`.

    Cells are small enough that all their points are within the radius of each other, so each point
    is linked to its cell's minimum. The closest pair across two cells always consists of boundary
    points: the endpoints of a cell's lines of equal latitude or longitude. Two cells get one edge
    if any such pair is within the radius. Coordinates have six decimal places, which bounds the
    number of points in a cell and on its boundary. No point may lie beyond `max_latitude`.
    """
    radius_deg = radius_m / geo.METRES_PER_DEGREE
    # Dividing by slightly more than sqrt(2) keeps a cell's diagonal within the radius.
    cell_size = radius_deg / 1.42
    max_row_offset = math.ceil(radius_deg / cell_size)
    lon_scale = math.cos(math.radians(max_latitude + radius_deg))
    max_column_offset = math.ceil(radius_deg / lon_scale / cell_size)

    cells = points.selectExpr(
        "struct(latitude, longitude) AS a",
        f"floor(latitude / {cell_size}D) AS _row",
        f"floor(longitude / {cell_size}D) AS _column",
    )
    flagged = with_reusable_shuffle(
        with_sql_columns(
            cells.repartition("_row", "_column"),
            b="min(a) OVER (PARTITION BY _row, _column)",
            _on_rim=" OR ".join(
                f"a = {agg}(a) OVER (PARTITION BY _row, _column, a.{axis})"
                for axis in POINT_COLUMNS
                for agg in ("min", "max")
            ),
        )
    )
    bounds = {
        f"{agg}_{axis}": f"{agg}(a.{axis})"
        for axis in POINT_COLUMNS
        for agg in ("min", "max")
    }
    by_cell = flagged.filter("_on_rim").groupBy("_row", "_column")
    boundaries = by_cell.agg(
        *to_named_columns(
            cell=struct_of(head="min(b)", rim="collect_list(a)", **bounds)
        )
    )
    forward_neighbours = ", ".join(
        struct_of(_row=f"_row + {row_offset}", _column=f"_column + {column_offset}")
        for row_offset in range(max_row_offset + 1)
        for column_offset in range(-max_column_offset, max_column_offset + 1)
        if (row_offset, column_offset) > (0, 0)
    )

    def candidate_points_sql(cell: str, other: str) -> str:
        """Return SQL for the boundary points of `cell` within the radius of `other`'s bounds."""
        lat_gap, lon_gap = (
            f"double(greatest({other}.min_{axis} - p.{axis}, p.{axis} - {other}.max_{axis}, 0))"
            for axis in POINT_COLUMNS
        )
        return f"filter({cell}.rim, p -> hypot({lat_gap}, {lon_gap} * {lon_scale}D) <= {1.001 * radius_deg}D)"

    probes = boundaries.selectExpr(
        "cell AS visitor", f"inline(array({forward_neighbours}))"
    )
    cell_pairs = with_pushdown_barrier(
        probes.join(boundaries, ["_row", "_column"]),
        near=candidate_points_sql("visitor", "cell"),
        far=candidate_points_sql("cell", "visitor"),
    )
    distance = geo.haversine_m("p.latitude", "p.longitude", "q.latitude", "q.longitude")
    connected_cells = cell_pairs.filter(
        f"exists(near, p -> exists(far, q -> {distance} <= {radius_m}))"
    )
    return flagged.select("a", "b").union(
        connected_cells.selectExpr("visitor.head", "cell.head")
    )


def _cell_index_sql(degrees: str) -> str:
    return f"floor(CAST({degrees} AS DOUBLE) / ({MIN_CELL_DEGREES}D * shiftleft(1L, 2 * _level)))"


def _explode_to_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per grid cell that it intersects at its `_level`."""
    grid_rows = with_sql_columns(
        boxes,
        _row=f"explode(sequence({_cell_index_sql('south_lat')}, {_cell_index_sql('north_lat')}))",
    )
    return with_sql_columns(
        grid_rows,
        _column=f"explode(sequence({_cell_index_sql('west_lon')}, {_cell_index_sql('east_lon')}))",
    )


def _grid_level_sql(size: float | str) -> str:
    """Return SQL for the finest level at which a box of this size intersects at most 3 x 3 cells."""
    return f"CAST(ceil(log(4, greatest({size}, {MIN_CELL_DEGREES}) / {2 * MIN_CELL_DEGREES}D)) AS INT)"


def _anchor_point_sql(low: str, high: str) -> str:
    """Return SQL for a coarse lattice point in an integer range. Similar ranges share the point."""
    bits = f"length(bin({high} - {low} + 1)) - 1"
    return f"shiftleft(shiftright({high}, {bits}), {bits})"
