"""Queries that load downloaded accident files into the star schema and audit the load."""

from pyspark.sql import DataFrame, SparkSession

from lanternway.jobs import accidents, checks, extracts, reconciliation
from lanternway.jobs.weather import link_weather
from lanternway.plans import columns, quality
from lanternway.queries import inputs
from lanternway.session import new_scratch_location
from lanternway.sources import accident_rows, downloads, pages
from lanternway.sources.landing import read_landed, stream_landed
from lanternway.storage import schema
from lanternway.storage.integrity import integrity_report
from lanternway.streaming.loads import stream_accidents


def download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portal's accident file download links, with their file type and topic."""
    return pages.extract_download_links(read_landed(spark, data_dir, "portal_pages"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the accident files from ZIP downloads, and list them with size and checksum."""
    downloads_df = read_landed(spark, data_dir, "accident_downloads")
    parts = extracts.extract_archives(
        downloads_df, new_scratch_location(spark, "archives")
    )
    return parts.filter("part_no = 0").drop("part_no", "content")


def accident_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all downloaded accident files into 52 named string columns."""
    return extracts.read_accident_files(
        read_landed(spark, data_dir, "accident_downloads"),
        read_landed(spark, data_dir, "csv_headers"),
        new_scratch_location(spark, "accident-files"),
    )


def accident_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read error or missing columns for each downloaded file."""
    downloads_df = read_landed(spark, data_dir, "accident_downloads")
    headers = read_landed(spark, data_dir, "csv_headers")
    return downloads.build_file_report(
        downloads.parse_downloads(downloads_df, headers, headers_only=True)
    )


def accident_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and valid record counts and the date range of each downloaded file."""
    downloads_df = read_landed(spark, data_dir, "accident_downloads")
    headers = read_landed(spark, data_dir, "csv_headers")
    split_by_member = downloads.SplitOptions(payload_bytes=0)
    return quality.build_file_inventory(
        downloads.parse_downloads(downloads_df, headers, splitting=split_by_member)
    )


def clean_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated valid landed rows with typed columns and a stable accident ID."""
    landed = read_landed(spark, data_dir, "accident_rows")
    return extracts.clean_rows(landed, new_scratch_location(spark, "clean-rows"))


def rejected_accident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invalid landed rows, each with its first failed validation check."""
    return accident_rows.get_rejected_rows(
        read_landed(spark, data_dir, "accident_rows")
    )


def calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return a new warehouse's date dimension, with weekdays, holidays and activities."""
    warehouse = inputs.create_warehouse(spark)
    accidents.load_calendar(
        warehouse, read_landed(spark, data_dir, "national_activities")
    )
    return warehouse.read(schema.DAYS)


def calendar_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar to 2020-2027, load the added years' accidents and reconcile by month."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    activities = read_landed(spark, data_dir, "national_activities")
    accidents.extend_calendar(warehouse, activities, "2020-01-01", "2027-12-31")
    return reconciliation.calendar_totals(warehouse)


def accident_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accident type dimension (severity, position and accident type)."""
    return _load_dimension(spark, data_dir, schema.ACCIDENT_TYPES)


def road_design_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road design dimension (road class and road form)."""
    return _load_dimension(spark, data_dir, schema.ROAD_DESIGNS)


def lane_design_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lane design dimension (lane dividers and edge markings)."""
    return _load_dimension(spark, data_dir, schema.LANE_DESIGNS)


def accident_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per accident, taken from its latest delivery."""
    return inputs.facts(spark, data_dir).accidents(
        "accident_id",
        "accident_date",
        "accident_time",
        "longitude",
        "latitude",
        *columns.TYPE_ATTRIBUTES,
        *columns.CASUALTIES,
    )


def environment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accident's first reported conditions and latest reported weather."""
    return inputs.facts(spark, data_dir).accidents("accident_id", *columns.ENVIRONMENT)


def party_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per accident party, keyed by a hash of its attributes."""
    return inputs.facts(spark, data_dir).parties(
        "row_hash", "accident_id", *columns.PARTY_COLUMNS
    )


def accident_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new warehouse from all landed rows and reconcile by month."""
    warehouse = inputs.create_warehouse(spark)
    accidents.backfill(
        warehouse,
        read_landed(spark, data_dir, "accident_rows"),
        read_landed(spark, data_dir, "national_activities"),
    )
    return reconciliation.monthly_totals(warehouse)


def accident_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest downloads into a loaded warehouse and return the outcome per accident."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir)
    delivered_at = accidents.refresh(
        warehouse,
        read_landed(spark, data_dir, "accident_downloads"),
        read_landed(spark, data_dir, "csv_headers"),
    )
    return reconciliation.delivery_outcome(warehouse, delivered_at)


def accident_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed rows into a new warehouse, and return the state of each accident."""
    warehouse = inputs.create_warehouse(spark)
    stream_accidents(warehouse, stream_landed(spark, data_dir, "accident_rows"))
    return reconciliation.accident_states(warehouse)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and count missing values, duplicate IDs and orphaned keys per table."""
    warehouse = inputs.create_loaded_warehouse(spark, data_dir, with_markets=True)
    link_weather(warehouse, inputs.read_staged_weather(spark, data_dir))
    return integrity_report(warehouse)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accidents referenced by landed rows but missing from the accident table."""
    return checks.report_orphans(read_landed(spark, data_dir, "accident_rows"))


def load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and previously seen rows per delivery."""
    return quality.load_quality(read_landed(spark, data_dir, "accident_rows"))


def column_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded and over-length values per column of the accident files."""
    return quality.check_column_conformance(
        read_landed(spark, data_dir, "accident_rows"),
        read_landed(spark, data_dir, "csv_headers"),
    )


def accident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how later deliveries revised accident severity and casualty counts."""
    return quality.summarize_accident_revisions(
        read_landed(spark, data_dir, "accident_rows")
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: schema.TableSpec
) -> DataFrame:
    warehouse = inputs.create_warehouse(spark)
    accidents.load_dimension(
        warehouse, dimension, read_landed(spark, data_dir, "accident_rows")
    )
    return warehouse.read(dimension)
