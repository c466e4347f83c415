"""Data quality checks on landed data: dropped records, duplicates, revisions and failed lookups."""

from pyspark.sql import DataFrame

from lanternway.functions import text
from lanternway.functions.clock import Calendar
from lanternway.functions.sql import (
    array_of,
    with_sql_columns,
    case_when,
    to_named_columns,
    is_in,
)
from lanternway.operators.joins import bloom_semi_join
from lanternway.plans.columns import (
    CASUALTIES,
    ACCIDENT_KEY,
    PARTY_IDENTITY,
    select_columns,
)
from lanternway.plans.facts import LandedFacts, parse_typed_rows
from lanternway.sources import accident_rows
from lanternway.sources.landing import ACCIDENT_FIELDS
from lanternway.sources.places import classify_responses

MAX_MISS_RATE = 0.5


def find_orphan_keys(landed: DataFrame) -> DataFrame:
    """Find accidents that were not loaded because their key appears only in invalid rows."""
    has_key = (
        f"is_well_formed OR {accident_rows.matches_formats(accident_rows.KEY_FORMATS)}"
    )
    keyed = accident_rows.check_rows(landed).filter(
        f"year(accident_at) >= 1 AND ({has_key})"
    )
    # Valid rows get a null id, so partial aggregation collapses them per accident before the shuffle.
    flagged = with_sql_columns(
        keyed, bad_row_id=f"IF({accident_rows.IS_VALID}, NULL, row_id)"
    )
    accidents = (
        parse_typed_rows(flagged, [], keep=["bad_row_id"])
        .groupBy(*ACCIDENT_KEY)
        .agg(
            *to_named_columns(
                was_loaded="any(bad_row_id IS NULL)",
                orphan_rows="count(DISTINCT bad_row_id)",
                first_row_id="min(bad_row_id)",
            )
        )
    )
    reason = (
        f"IF({Calendar().covers('accident_at')}, 'no_valid_row', 'outside_calendar')"
    )
    return select_columns(
        with_sql_columns(accidents.filter("NOT was_loaded"), reason=reason),
        "accident_date",
        "accident_time",
        "longitude",
        "latitude",
        "reason",
        "orphan_rows",
        "first_row_id",
    )


def load_quality(landed: DataFrame) -> DataFrame:
    """Count duplicate, rejected and valid rows and new accidents per delivery."""
    file_counts = (
        landed.groupBy("delivered_at", "source_file")
        .agg(
            *to_named_columns(
                landed_rows="count(*)", distinct_rows="count(DISTINCT row_id)"
            )
        )
        .selectExpr("*", "1L AS files")
    )
    party_key = (*ACCIDENT_KEY, "delivered_at", *PARTY_IDENTITY)
    versions = (
        LandedFacts(landed)
        .rows(*party_key, "row_id")
        .groupBy(*party_key)
        .agg(*to_named_columns(valid_rows="count(DISTINCT row_id)"))
        .groupBy(*ACCIDENT_KEY, "delivered_at")
        .agg(*to_named_columns(valid_rows="sum(valid_rows)", parties="count(*)"))
    )
    first_delivered_at = (
        f"min(delivered_at) OVER (PARTITION BY {', '.join(ACCIDENT_KEY)})"
    )
    flagged_versions = with_sql_columns(
        versions, is_new=f"delivered_at = {first_delivered_at}"
    )
    valid_rows = "coalesce(sum(valid_rows), 0)"
    return (
        file_counts.unionByName(flagged_versions, allowMissingColumns=True)
        .groupBy("delivered_at")
        .agg(
            *to_named_columns(
                files="sum(files)",
                landed_rows="sum(landed_rows)",
                repeated_rows="sum(landed_rows - distinct_rows)",
                rejected_rows=f"sum(distinct_rows) - {valid_rows}",
                valid_rows=valid_rows,
                accidents="count(is_new)",
                new_accidents="count_if(is_new)",
                duplicate_parties="coalesce(sum(valid_rows - parties), 0)",
            )
        )
    )


def check_column_conformance(landed: DataFrame, csv_headers: DataFrame) -> DataFrame:
    """Count values per field that are missing, padded or too long for the warehouse.

    All rows are counted map-side. Only rows with a duplicate id are shuffled in full, to subtract
    the extra copies from the counts.
    """
    rows = landed.selectExpr("row_id", f"array({', '.join(ACCIDENT_FIELDS)}) AS fields")
    duplicate_ids = landed.groupBy("row_id").count().filter("count > 1")
    duplicate_groups = bloom_semi_join(rows, duplicate_ids, "row_id").groupBy(
        "row_id", "fields"
    )
    corrections = duplicate_groups.agg(*to_named_columns(times="1 - count(*)")).filter(
        "times < 0"
    )
    histogram = (
        with_sql_columns(rows, times="1L")
        .unionByName(corrections)
        .selectExpr("times", "posexplode(fields) AS (position, value)")
        .groupBy(
            "position",
            *to_named_columns(
                length=f"length({text.strip('value')})", landed="length(value)"
            ),
        )
        .agg(*to_named_columns(occurrences="sum(times)"))
        .selectExpr("*", f"{array_of(ACCIDENT_FIELDS)}[position] AS field_name")
    )
    field_limits = csv_headers.select("field_name", "max_length").distinct()
    known_fields = field_limits.filter(is_in("field_name", ACCIDENT_FIELDS))

    def count_where(condition: str) -> str:
        return f"coalesce(sum(occurrences) FILTER (WHERE {condition}), 0)"

    return (
        known_fields.join(histogram, "field_name", "left")
        .groupBy("field_name", "max_length")
        .agg(
            *to_named_columns(
                checked_rows=count_where("true"),
                missing_values=count_where("coalesce(length, 0) = 0"),
                padded_values=count_where("length > 0 AND length < landed"),
                longest="nullif(max(length), 0)",
                overlong_values=count_where("length > max_length"),
            )
        )
    )


def summarize_accident_revisions(landed: DataFrame) -> DataFrame:
    """Summarize severity and casualty revisions for each accident delivered more than once."""
    outcome_columns = ("accident_category", *CASUALTIES)
    versions = LandedFacts(landed).versions(*outcome_columns)
    current = f"struct({', '.join(outcome_columns)})"
    previous = f"lag({current}) OVER (PARTITION BY {', '.join(ACCIDENT_KEY)} ORDER BY delivered_at)"
    history = (
        with_sql_columns(versions, is_change=f"{previous} <> {current}")
        .groupBy(*ACCIDENT_KEY)
        .agg(
            *to_named_columns(
                versions="count(*)",
                changes="count_if(is_change)",
                first_delivered_at="min(delivered_at)",
                last_delivered_at="max(delivered_at)",
                first_death_count="min_by(death_count, delivered_at)",
                last_death_count="max_by(death_count, delivered_at)",
                first_injury_count="min_by(injury_count, delivered_at)",
                last_injury_count="max_by(injury_count, delivered_at)",
            )
        )
    )
    metric_columns = history.columns[len(ACCIDENT_KEY) :]
    revised = select_columns(
        history.filter("versions > 1"), "accident_id", *metric_columns
    )
    return with_sql_columns(
        revised, became_fatal="first_death_count = 0 AND last_death_count > 0"
    )


def compute_lookup_quality(responses: DataFrame) -> DataFrame:
    """Count place lookup hits, misses and errors per crawl, and flag whether the crawl passed."""
    crawls = (
        classify_responses(responses)
        .groupBy(*to_named_columns(crawl_date="CAST(fetched_at AS DATE)"))
        .agg(
            *to_named_columns(
                responses="count(*)",
                hits="count_if(outcome = 'hit')",
                misses="count_if(outcome = 'miss')",
                transient_errors="count_if(outcome = 'transient_error')",
                permanent_errors="count_if(outcome = 'permanent_error')",
            )
        )
    )
    return with_sql_columns(
        crawls,
        miss_rate="misses / responses",
        passed=f"hits + misses = responses AND misses <= {MAX_MISS_RATE} * responses",
    )


def compute_directory_lookup_coverage(
    directory: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report whether each listed market name's place lookup succeeded, failed or never ran."""
    listings = directory.selectExpr("market_name", "'listed' AS outcome")
    lookups = classify_responses(responses).selectExpr(
        "query_name AS market_name", "outcome", "fetched_at"
    )
    counts_by_name = (
        listings.unionByName(lookups, allowMissingColumns=True)
        .groupBy("market_name")
        .agg(
            *to_named_columns(
                listings="count_if(outcome = 'listed')",
                lookups="count_if(outcome <> 'listed')",
                hits="count_if(outcome = 'hit')",
                last_hit_at="max(fetched_at) FILTER (WHERE outcome = 'hit')",
            )
        )
    )
    outcome = case_when({"found": "hits > 0", "failed": "lookups > 0"}, "never_asked")
    return with_sql_columns(counts_by_name.filter("listings > 0"), outcome=outcome)


def build_file_inventory(parsed: DataFrame) -> DataFrame:
    """Summarize each file from `parse_downloads`: record counts and date range of valid records."""
    valid_date = f"IF({accident_rows.IS_VALID}, date(accident_at), NULL)"
    records = accident_rows.check_rows(parsed)
    return records.groupBy("download_id", "member_no", "source_file", "problem").agg(
        *to_named_columns(
            records="count_if(record_no > 0)",
            valid_records=f"count({valid_date})",
            first_day=f"min({valid_date})",
            last_day=f"max({valid_date})",
        )
    )
