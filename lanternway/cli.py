"""Run the jobs and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lanternway.errors import JobError
from lanternway.functions import clock
from lanternway.functions.geo import Box
from lanternway.jobs import (
    accidents,
    checks,
    extracts,
    markets,
    marts,
    pages,
    reconciliation,
)
from lanternway.jobs.heatmap import HeatMap
from lanternway.jobs.maintenance import PublishedData, latest_deliveries, merge_delivery
from lanternway.jobs.publication import run_refresh_cycle
from lanternway.jobs.weather import load_weather
from lanternway.models import fatality
from lanternway.operators.reuse import materialize
from lanternway.plans import weather
from lanternway.plans.markets import build_market_sites
from lanternway.plans.slices import Slice
from lanternway.queries import inputs
from lanternway.queries.catalogue import get_all_queries
from lanternway.session import build_session
from lanternway.sources.downloads import list_downloads
from lanternway.sources.landing import read_landed, stream_landed
from lanternway.sources.weather import to_stage_schema
from lanternway.storage import schema
from lanternway.storage.stage import WeatherStage
from lanternway.storage.warehouse import Warehouse
from lanternway.streaming import loads
from lanternway.streaming.links import stream_links
from lanternway.streaming.weekly import WeeklyCountsStore

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

MAX_DISPLAY_ROWS = 100
OPTIONS = {
    "--data": dict(required=True, help="folder with the landed <table>.parquet inputs"),
    "--warehouse": dict(required=True, help="location of the star schema"),
    "--by-year": dict(
        action="store_true", help="partition new fact tables by year, not by month"
    ),
    "--buckets": dict(
        type=int, help="of the fact tables, 0 for none; by default to suit the data"
    ),
    "--stage": dict(required=True, help="location of the weather stage"),
    "--output": dict(required=True, help="location to publish to"),
    "--marts": dict(required=True, help="location of the marts"),
    "--risk": dict(required=True, help="location of the precomputed dashboard data"),
    "--model": dict(required=True, help="location of the fatality model"),
    "--start": dict(type=date.fromisoformat, default=clock.FIRST_DAY, help="first day"),
    "--end": dict(type=date.fromisoformat, default=clock.LAST_DAY, help="last day"),
    "--language": dict(
        choices=clock.WEEKDAY_NAMES, default="zh_tw", help="of the weekday names"
    ),
    "--files": dict(
        help="folder of ZIP and CSV files to take in place of accident_downloads"
    ),
    "--files-per-batch": dict(type=int, default=accidents.FILES_PER_BATCH),
    "--years": dict(
        type=int, nargs="+", help="years to load; by default the current one"
    ),
    "--today": dict(
        type=date.fromisoformat, help="the date to plan from; by default the real one"
    ),
    "--import-hours": dict(
        action="store_true", help="fill an empty stage from weather_hours"
    ),
    "--every": dict(
        help="keep running, e.g. '10 minutes'; by default stop when caught up"
    ),
    "--last-training-year": dict(type=int, required=True),
    "--param": dict(nargs=2, action="append", default=[], metavar=("NAME", "VALUE")),
    "--save": dict(help="location to publish the result to"),
    "--radius": dict(
        type=float, default=500, help="metres around each market, from 500 to 3000"
    ),
    "--year": dict(type=int, dest="accident_year"),
    "--quarter": dict(type=int, dest="accident_quarter"),
    "--month": dict(type=int, dest="accident_month"),
    "--weekday": dict(type=int, dest="weekday_no", help="Monday is 1"),
    "--slot": dict(choices=("Day", "Night"), dest="time_slot"),
    "--region": dict(),
    "--city": dict(),
    "--first-day": dict(type=date.fromisoformat),
    "--last-day": dict(type=date.fromisoformat),
    "--delivery": dict(
        type=datetime.fromisoformat, help="its delivered_at; by default the latest"
    ),
    "--since": dict(
        type=int, required=True, help="the version of the table that was read last"
    ),
    "--weather-data": dict(
        help="folder with weather_hours.parquet, if not that of --data"
    ),
    "--point": dict(type=float, nargs=2, metavar=("LAT", "LON")),
    "--radius-km": dict(
        type=float, default=0.5, help="how far the box reaches from the point"
    ),
    "--box": dict(type=float, nargs=4, metavar=("SOUTH", "NORTH", "WEST", "EAST")),
    "--min-accidents": dict(type=int, default=3, help="how many make a hotspot"),
    "--zooms": dict(type=int, nargs=2, default=(8, 16), metavar=("MIN", "MAX")),
    "--tile": dict(type=int, nargs=3, required=True, metavar=("ZOOM", "X", "Y")),
    "--map": dict(required=True, help="location of the heat map"),
    "table": dict(help="a mart, nearby_box, national_master or market_risk_precompute"),
    "name": dict(
        choices=get_all_queries(), metavar="name", help="see the `list` command"
    ),
    "statement": dict(help="e.g. 'SELECT * FROM fact_accident WHERE day_id = :day'"),
}
_LOAD_OPTIONS = ("--data", "--warehouse", "--by-year", "--buckets")
_TIME_OPTIONS = ("--year", "--quarter", "--month", "--weekday", "--slot")
_AREA_OPTIONS = ("--region", "--city")
_LOCATION_OPTIONS = ("--point", "--radius-km", "--box")
_SCOPE_OPTIONS = (
    "[--warehouse]",
    "--radius",
    *_TIME_OPTIONS,
    *_AREA_OPTIONS,
    "--first-day",
    "--last-day",
)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a subcommand. Brackets make a normally required option optional for it."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("calendar", *_LOAD_OPTIONS, "--start", "--end", "--language")
def _calendar(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables and load the day dimension."""
    activities_df = read_landed(spark, args.data, "national_activities")
    accidents.load_calendar(
        _warehouse(spark, args), activities_df, args.start, args.end, args.language
    )


@command("extend-calendar", *_LOAD_OPTIONS, "--start", "--end", "--language")
def _extend_calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add dates to the calendar, and load the quarantined accidents for those dates."""
    warehouse = _warehouse(spark, args)
    activities_df = read_landed(spark, args.data, "national_activities")
    accidents.extend_calendar(
        warehouse, activities_df, args.start, args.end, args.language
    )
    return reconciliation.calendar_totals(warehouse).orderBy(*reconciliation.MONTH)


@command("backfill", *_LOAD_OPTIONS, "--files-per-batch", "--language")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all landed accident rows in restartable batches."""
    warehouse = _warehouse(spark, args)
    landed_df = read_landed(spark, args.data, "accident_rows")
    activities_df = read_landed(spark, args.data, "national_activities")
    accidents.backfill(
        warehouse, landed_df, activities_df, args.files_per_batch, args.language
    )
    return reconciliation.monthly_totals(warehouse).orderBy(*reconciliation.MONTH)


@command("refresh", *_LOAD_OPTIONS, "--files")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the latest accident downloads into the warehouse."""
    warehouse = _warehouse(spark, args)
    delivery = accidents.refresh(warehouse, *_read_download_inputs(spark, args))
    return (
        reconciliation.delivery_outcome(warehouse, delivery)
        .groupBy("load_action")
        .count()
    )


@command("markets", *_LOAD_OPTIONS)
def _markets(spark: SparkSession, args: Namespace) -> None:
    """Merge landed place responses into the market table."""
    responses_df = read_landed(spark, args.data, "place_responses")
    markets.load_markets(
        _warehouse(spark, args), responses_df, inputs.read_regions(spark, args.data)
    )


@command("weather", *_LOAD_OPTIONS, "--stage", "--years", "--today", "--import-hours")
def _weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage weather responses, then refresh the current year or backfill other years."""
    warehouse = _warehouse(spark, args)
    today = args.today or date.today()
    loaded_by_year = load_weather(
        warehouse,
        WeatherStage(spark, args.stage),
        read_landed(spark, args.data, "weather_responses"),
        args.years or [today.year],
        today,
        read_landed(spark, args.data, "weather_hours") if args.import_hours else None,
    )
    if failed_years := [
        year for year, is_loaded in loaded_by_year.items() if not is_loaded
    ]:
        raise JobError(f"the stage has no usable weather for {failed_years}")
    return reconciliation.weather_coverage(warehouse, loaded_by_year).orderBy(
        *reconciliation.MONTH
    )


@command("marts", "--warehouse", "--output")
def _marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the eight reporting marts."""
    marts.rebuild_marts(_warehouse(spark, args), args.output)
    return marts.control_totals(spark, args.output)


@command("precompute", "--warehouse", "--output")
def _precompute(spark: SparkSession, args: Namespace) -> None:
    """Publish the nearby pedestrian table, the national master table and the audit statistics."""
    markets.precompute_risk(_warehouse(spark, args), args.output)


@command("cycle", *_LOAD_OPTIONS, "--files", "--marts", "--risk", "--save")
def _cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the warehouse, republish marts and dashboard data, and report the changes."""
    changes_df = run_refresh_cycle(
        _warehouse(spark, args),
        *_read_download_inputs(spark, args),
        args.marts,
        args.risk,
    )
    return changes_df.orderBy(expr("new_accidents + corrected_accidents").desc())


@command("merge-delivery", *_LOAD_OPTIONS, "--delivery", "--marts", "--risk", "--save")
def _merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one delivery of accident rows, and republish only the affected months."""
    landed_df = checks.require_rows(
        read_landed(spark, args.data, "accident_rows"), "accident rows"
    )
    delivered_at = args.delivery or latest_deliveries(landed_df, 1)[0]
    delivery_df = landed_df.filter(f"delivered_at = TIMESTAMP_NTZ'{delivered_at}'")
    return merge_delivery(_warehouse(spark, args), delivery_df, args.marts, args.risk)


@command("republish", "--warehouse", "--marts", "--risk")
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Update marts and dashboard data for the months changed by batch or streaming loads."""
    PublishedData(spark, args.marts, args.risk).refresh(_warehouse(spark, args))


@command("changes", "table", "--since", "--marts", "--risk", "--save")
def _changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the keys inserted, updated and deleted in a published table since a given version."""
    return PublishedData(spark, args.marts, args.risk).changed_keys(
        args.table, args.since
    )


@command("rebucket", "--warehouse", "--buckets")
def _rebucket(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the fact tables with a new bucket count, for when they outgrow the current one."""
    log.info(
        "the facts have %d buckets", _warehouse(spark, args).rebucket(args.buckets)
    )


@command("market-page", "--warehouse", "--output", "--radius", *_TIME_OPTIONS)
def _market_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each market's summary, hours, causes and map points for a radius and time filter."""
    page = pages.market_page(_warehouse(spark, args), args.radius, _build_slice(args))
    return _publish_page(page, args.output)["summary"]


@command(
    "area-page",
    "--data",
    "--warehouse",
    "--risk",
    "--output",
    *_TIME_OPTIONS,
    *_AREA_OPTIONS,
)
def _area_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the ranking, risk quadrants and yearly trend for an area and time filter."""
    risk_tables = markets.RiskTables(spark, args.risk)
    regions = inputs.read_regions(spark, args.data)
    page = pages.AreaPages(_warehouse(spark, args), risk_tables, regions).page(
        _build_slice(args)
    )
    return _publish_page(page, args.output)["ranking"]


@command(
    "national-page",
    "--data",
    "--warehouse",
    "--risk",
    "--output",
    *_TIME_OPTIONS,
    "--region",
)
def _national_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the city matrix for all years, and the city ranking for a time filter."""
    risk_tables = markets.RiskTables(spark, args.risk)
    regions = inputs.read_regions(spark, args.data)
    area_pages = pages.AreaPages(_warehouse(spark, args), risk_tables, regions)
    return _publish_page(area_pages.national_page(_build_slice(args)), args.output)[
        "matrix"
    ]


@command(
    "point-page",
    "--warehouse",
    "--marts",
    "--output",
    *_LOCATION_OPTIONS,
    "--min-accidents",
)
def _point_page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the monthly trend and hotspots around a point or within a bounding box."""
    if bool(args.point) == bool(args.box):
        raise ValueError("give either --point or --box")
    bbox = Box(*args.box) if args.box else Box.around(*args.point, args.radius_km)
    page = pages.PointPages(_warehouse(spark, args), args.marts).page(
        bbox, args.min_accidents
    )
    return _publish_page(page, args.output)["trend"].orderBy("accident_yearmonth")


@command("heatmap", "--warehouse", "--output", "--zooms")
def _heatmap(spark: SparkSession, args: Namespace) -> None:
    """Publish heat map tiles of all accidents for a range of zoom levels."""
    HeatMap(spark, args.output).publish(_warehouse(spark, args), *args.zooms)


@command("tile", "--map", "--tile", "--save")
def _tile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the bins for one tile of a published heat map."""
    return HeatMap(spark, args.map).tile(*args.tile)


@command("stream-accidents", *_LOAD_OPTIONS, "--files-per-batch", "--every")
def _stream_accidents(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming accident files into the star schema."""
    accident_stream = stream_landed(
        spark, args.data, "accident_rows", args.files_per_batch
    )
    loads.stream_accidents(_warehouse(spark, args), accident_stream, args.every)


@command("stream-weather", *_LOAD_OPTIONS, "--files-per-batch", "--every")
def _stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Load weather for the stored accidents as hourly weather files arrive."""
    warehouse = _warehouse(spark, args)
    accident_hours_df = materialize(
        weather.aggregate_accident_hours(
            warehouse.facts().accidents(*weather.CELL_HOUR)
        )
    )
    weather_stream = to_stage_schema(
        stream_landed(spark, args.data, "weather_hours", args.files_per_batch)
    )
    loads.stream_weather(warehouse, weather_stream, accident_hours_df, args.every)


@command(
    "stream-links", *_LOAD_OPTIONS, "--weather-data", "--files-per-batch", "--every"
)
def _stream_links(spark: SparkSession, args: Namespace) -> None:
    """Stream accidents and weather, and link them regardless of arrival order."""
    accident_stream = stream_landed(
        spark, args.data, "accident_rows", args.files_per_batch
    )
    weather_dir = args.weather_data or args.data
    weather_stream = stream_landed(
        spark, weather_dir, "weather_hours", args.files_per_batch
    )
    stream_links(
        _warehouse(spark, args),
        accident_stream,
        to_stage_schema(weather_stream),
        args.every,
    )


@command(
    "stream-weekly", "--data", "--warehouse", "--output", "--files-per-batch", "--every"
)
def _stream_weekly(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update weekly pedestrian accident counts for each stored market."""
    sites = build_market_sites(_warehouse(spark, args).read(schema.MARKETS))
    accident_stream = stream_landed(
        spark, args.data, "accident_rows", args.files_per_batch
    )
    WeeklyCountsStore(spark, args.output).follow(accident_stream, sites, args.every)


@command("train", "--warehouse", "--model", "--last-training-year")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit the fatality model, and save it with evaluation metrics for the later, held-out years."""
    fatality.train_and_score(
        _warehouse(spark, args).facts(), args.model, args.last_training_year
    )


@command("score", "--warehouse", "--model", "--save")
def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the stored accidents with a saved fatality model."""
    features_df = fatality.build_accident_features(_warehouse(spark, args).facts())
    return fatality.FatalityModel.load(spark, args.model).score(features_df)


@command("verify", "--warehouse")
def _verify(spark: SparkSession, args: Namespace) -> None:
    """Check the required columns, unique keys and foreign keys of all dimensions and facts."""
    for table in checks.verify_warehouse(_warehouse(spark, args)):
        log.info("%s is consistent, with %d rows", table.table_name, table.stored_rows)


@command("sql", "statement", "--warehouse", "[--marts]", "--param", "--save")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a parameterized SQL query against the warehouse and the marts."""
    extra_tables = marts.mart_tables(spark, args.marts) if args.marts else None
    return _warehouse(spark, args).sql(args.statement, dict(args.param), extra_tables)


@command("query", "name", "--data", "--save", *_SCOPE_OPTIONS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query. Analytical queries accept filters and can read from a warehouse."""
    query = get_all_queries()[args.name]
    warehouse = _warehouse(spark, args) if args.warehouse else None
    scope = inputs.Scope(warehouse, _build_slice(args), args.radius)
    if scope == inputs.DEFAULT_SCOPE:
        return query(spark, args.data)
    if "scope" not in inspect.signature(query).parameters:
        raise JobError(f"{args.name} always covers the whole of the landed tables")
    return query(spark, args.data, scope=scope)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    partition_by_month = not getattr(args, "by_year", False)
    num_buckets = getattr(args, "buckets", None)
    return Warehouse(spark, args.warehouse, partition_by_month, num_buckets)


def _read_download_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Return the downloads to load and the known CSV headers."""
    headers_df = read_landed(spark, args.data, "csv_headers")
    if args.files:
        return list_downloads(spark, args.files), headers_df
    return read_landed(spark, args.data, "accident_downloads"), headers_df


def _build_slice(args: Namespace) -> Slice:
    return Slice(
        **{field.name: getattr(args, field.name, None) for field in fields(Slice)}
    )


def _publish_page(page: pages.Page, output_dir: str) -> dict[str, DataFrame]:
    return {
        name: extracts.publish(df, f"{output_dir}/{name}")
        for name, df in vars(page).items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanternway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options:
            flag = option.strip("[]")
            overrides = {} if flag == option else {"required": False}
            subparser.add_argument(flag, **OPTIONS[flag] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 when a job rejects its input or fails a check."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanternway").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(
        f"lanternway {args.command}"
    )
    try:
        result_df = handler(spark, args)
    except (JobError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    if getattr(args, "save", None):
        result_df = extracts.publish(result_df, args.save)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0
