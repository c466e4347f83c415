"""Geospatial helpers: national bounds, regions, bounding boxes, distances, projections and grids."""

import math
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_UP, Decimal
from itertools import product, starmap

from lanternway.functions.sql import array_of, case_when

COORDINATE_TYPE = "DECIMAL(10,6)"
CELL_COORDINATE_TYPE = "DECIMAL(6,2)"

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Bounding boxes use the same approximation for both axes.
BOX_METRES_PER_DEGREE = 111_000
WEATHER_GRID_STEP = Decimal("0.05")

# The national bounds, in degrees.
SOUTH = Decimal("21.755")
NORTH = Decimal("25.93916")
WEST = Decimal("119.30083")
EAST = Decimal("124.56916")

# Order of the Hilbert curve. Halving 360 degrees this many times gives cells of about 40 m.
HILBERT_LEVELS = 20
# Spark evaluates each traversal step in interpreted mode, so process this many levels per step.
_HILBERT_STRIDE = 4
# Hilbert curve state table, indexed by orientation and then by quadrant (south-west, north-west,
# south-east, north-east). Each entry is (visit order, next orientation).
_HILBERT_TRANSITIONS = (
    ((0, 1), (1, 0), (3, 3), (2, 0)),
    ((0, 0), (3, 2), (1, 1), (2, 1)),
    ((2, 2), (3, 1), (1, 2), (0, 3)),
    ((2, 3), (1, 3), (3, 0), (0, 2)),
)

Degrees = Decimal | float | str


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: Degrees
    north: Degrees
    west: Degrees
    east: Degrees

    def __post_init__(self) -> None:
        if _exact(self.south) > _exact(self.north) or _exact(self.west) > _exact(
            self.east
        ):
            raise ValueError(f"the edges of {self} are the wrong way round")

    @classmethod
    def around(
        cls, latitude: Degrees, longitude: Degrees, radius_km: Degrees = "0.5"
    ) -> "Box":
        """Build a box extending `radius_km` / 111 degrees from a centre rounded to four decimals."""
        lat, lon = (
            _round_decimal(value, 4, ROUND_HALF_UP) for value in (latitude, longitude)
        )
        half_width = _exact(radius_km) * 1000 / BOX_METRES_PER_DEGREE
        return cls(
            lat - half_width, lat + half_width, lon - half_width, lon + half_width
        )

    def holds(self) -> str:
        """Return a predicate that matches points inside the box.

        Bounds are rounded inward to the coordinates' six decimals to allow predicate pushdown.
        """
        bounds = {
            "latitude": (self.south, self.north),
            "longitude": (self.west, self.east),
        }
        return " AND ".join(
            f"{axis} BETWEEN {_round_decimal(low, 6, ROUND_CEILING)} AND {_round_decimal(high, 6, ROUND_FLOOR)}"
            for axis, (low, high) in bounds.items()
        )


def _exact(value: Degrees) -> Decimal:
    if not math.isfinite(float(value)):
        raise ValueError(f"{value} is no coordinate or distance")
    return Decimal(str(value))


def _round_decimal(value: Degrees, decimals: int, rounding: str) -> Decimal:
    return _exact(value).quantize(Decimal(1).scaleb(-decimals), rounding)


def is_in_country(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"({lat} BETWEEN {SOUTH} AND {NORTH} AND {lon} BETWEEN {WEST} AND {EAST})"


def geographic_region(lat: str = "latitude", lon: str = "longitude") -> str:
    """Classify a point as east, north, central or south using only its coordinates."""
    return case_when(
        {
            "東部": f"{lon} > 121.5 AND {lat} < 24.5",
            "北部": f"{lat} > 24.45",
            "中部": f"{lat} > 23.45",
        },
        otherwise="南部",
    )


def bbox_half_width_degrees(metres: int) -> Decimal:
    """Convert a bounding box half-width from metres to degrees.

    Coordinates have six decimals, so truncating the result to six decimals selects the same points.
    """
    return Decimal(metres * 1_000_000 // BOX_METRES_PER_DEGREE).scaleb(-6)


def circle_extent_degrees(metres: float, lat: str) -> tuple[str, str]:
    """Return latitude and longitude offsets guaranteed to enclose a circle centred at `lat`."""
    lat_delta = f"{metres / METRES_PER_DEGREE + 1e-6:.6f}"
    min_cos_lat = f"greatest(cos(radians(least(abs({lat}) + {lat_delta}, 90))), 1e-9)"
    return (
        lat_delta,
        f"CAST(least({lat_delta} / {min_cos_lat} + 1e-6, 360) AS {COORDINATE_TYPE})",
    )


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance in metres."""
    half_chord_squared = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(least(sqrt({half_chord_squared}), 1D)))"


def web_mercator(
    grid_size: int, lat: str = "latitude", lon: str = "longitude"
) -> tuple[str, str]:
    """Project a point to (x, y) on a Web Mercator grid `grid_size` cells wide, origin north-west."""
    return (
        f"floor({grid_size}D * (double({lon}) + 180) / 360)",
        f"floor({grid_size}D * (1 - asinh(tan(radians(double({lat})))) / pi()) / 2)",
    )


def hilbert_key(lat: str = "latitude", lon: str = "longitude") -> str:
    """Compute a point's Hilbert curve index. Any contiguous index range covers a compact area.

    The `path` accumulator holds the partial index, with the orientation in its two low bits.
    """
    x, y = (
        f"floor((double({axis}) + 180) / 360 * {2**HILBERT_LEVELS})"
        for axis in (lon, lat)
    )
    block_size = 2**_HILBERT_STRIDE
    block_paths = starmap(
        _hilbert_block_path, product(range(4), range(block_size), range(block_size))
    )
    # Spark plans a single string literal faster than a thousand integer literals.
    lookup_table = (
        f"CAST(split('{' '.join(map(str, block_paths))}', ' ') AS ARRAY<INT>)"
    )
    column, row = (
        f"(shiftright(point.{axis}, level) & {block_size - 1})" for axis in "xy"
    )
    step = f"{lookup_table}[int((path % 4 * {block_size} + {column}) * {block_size} + {row})]"
    levels = array_of(reversed(range(0, HILBERT_LEVELS, _HILBERT_STRIDE)))
    traversal = f"aggregate({levels}, 0L, (path, level) -> path DIV 4 * {4 * block_size**2} + {step})"
    return (
        f"transform(array(struct({x} AS x, {y} AS y)), point -> {traversal} DIV 4)[0]"
    )


def _hilbert_block_path(facing: int, x: int, y: int) -> int:
    """Return the packed index and orientation of cell (x, y) in a block with orientation `facing`."""
    index = 0
    for level in reversed(range(_HILBERT_STRIDE)):
        visit_order, facing = _HILBERT_TRANSITIONS[facing][
            (x >> level & 1) * 2 + (y >> level & 1)
        ]
        index = 4 * index + visit_order
    return 4 * index + facing


def grid_index(degrees: str) -> str:
    """Return the index of the nearest weather grid line as a double, rounding half to even."""
    return f"rint(CAST({degrees} AS DOUBLE) / {WEATHER_GRID_STEP}D)"


def snap_to_grid(degrees: str) -> str:
    """Snap to the nearest weather grid line. Returns null for null, NaN or overflowing input."""
    snapped = f"try_cast({grid_index(degrees)} AS INT) * {WEATHER_GRID_STEP}"
    return f"try_cast({snapped} AS {CELL_COORDINATE_TYPE})"
