"""Read downloaded accident files: plain CSVs, and ZIP archives containing CSVs and other files.

A downloads table has either a `path` or a `payload` column. Paths are read member by member
through `MemberSource`. A payload is extracted in the task that scans it, unless it is a large
archive, in which case it is staged in the shared directory and then read by path.
"""

import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lanternway.functions import text
from lanternway.functions.sql import with_sql_columns, literal, to_named_columns
from lanternway.operators.fetch import collect_small
from lanternway.operators.joins import lookup_join
from lanternway.operators.parallelism import repartition_evenly
from lanternway.operators.ranking import with_row_number
from lanternway.operators.reuse import materialize
from lanternway.session import new_scratch_location
from lanternway.sources.accident_files import (
    UNREADABLE_ARCHIVE,
    UNSUPPORTED_FILE_TYPE,
    AccidentFile,
    CorruptArchiveError,
    ReadOptions,
)
from lanternway.sources.landing import ACCIDENT_FIELDS
from lanternway.sources.member_source import TASK_BYTES, Download, MemberSource, locate
from lanternway.storage.folder import StorageDirectory


@dataclass(frozen=True)
class SplitOptions:
    """Uncompressed size thresholds for splitting archives across tasks. They never affect results.

    Payloads larger than `payload_bytes` are split by member; use None if pyarrow can't access the
    shared directory. Members are packed into one task up to `task_bytes`.
    """

    payload_bytes: int | None = 4 * TASK_BYTES
    task_bytes: int = TASK_BYTES


def list_downloads(spark: SparkSession, location: str) -> DataFrame:
    """List a directory's files as downloads numbered by modification time, without reading them."""
    files = spark.read.format("binaryFile").load(location).drop("content")
    return with_row_number(
        files, [], ["modificationTime", "path"], "file_no"
    ).selectExpr(
        "CAST(file_no AS BIGINT) AS download_id",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
        "substring_index(path, '/', -1) AS file_name",
        "substring_index(path, '.', -1) AS file_type",
        "path",
        "length AS size_bytes",
    )


def with_checksum(downloads: DataFrame) -> DataFrame:
    """Add a hash of the payload or file size to distinguish downloads with the same name and time."""
    hash_column = "payload" if "payload" in downloads.columns else "size_bytes"
    return with_sql_columns(downloads, checksum=f"xxhash64({hash_column})")


def unpack_archives(
    downloads: DataFrame, splitting: SplitOptions = SplitOptions()
) -> DataFrame:
    """Extract the accident files from ZIP downloads, returning one row per `content` part.

    Parts are numbered from 0 and have a bounded size; part 0 has the file's size and SHA-256. An
    archive that can't be fully read produces a single row with `problem` set instead.
    """
    parts = _read_files(
        downloads.filter("lower(file_type) = 'zip'"), ReadOptions(), splitting
    )
    return parts.withColumnRenamed("source_file", "member_name")


def parse_downloads(
    downloads: DataFrame,
    csv_headers: DataFrame,
    headers_only: bool = False,
    splitting: SplitOptions = SplitOptions(),
) -> DataFrame:
    """Parse every accident file, matching fields by header text because column order varies.

    Each file produces a row with `record_no` 0, holding its header or its `problem`, plus one row
    per data record. Use `build_file_report` and `extract_data_records` to separate the two.
    """
    header_mapping = collect_small(
        csv_headers.select("header_text", "field_name"), "CSV headers"
    )
    return _read_files(
        downloads, ReadOptions(dict(header_mapping), headers_only), splitting
    )


def extract_data_records(parsed_df: DataFrame) -> DataFrame:
    """Return the data records of parsed files, with fields trimmed and empty strings as null."""
    cleaned_exprs = (
        f"{text.strip_to_null(name)} AS {name}" for name in ACCIDENT_FIELDS
    )
    records = parsed_df.filter("record_no > 0")
    return records.selectExpr("download_id", "member_no", "record_no", *cleaned_exprs)


def build_file_report(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed file with its read error or, if readable, its missing columns."""
    missing_sql = ", ".join(
        f"IF({name} IS NULL, {literal(name)}, NULL)" for name in ACCIDENT_FIELDS
    )
    return parsed_df.filter("record_no = 0").selectExpr(
        "download_id",
        "member_no",
        "source_file",
        "problem",
        f"IF(problem IS NULL, nullif(concat_ws(',', {missing_sql}), ''), NULL) AS missing_columns",
    )


def _read_files(
    downloads: DataFrame, read_options: ReadOptions, splitting: SplitOptions
) -> DataFrame:
    """Read the files eagerly and materialize the result, so reusing it doesn't read them again."""
    if "payload" not in downloads.columns:
        return _read_by_member(downloads, read_options, splitting)
    spark = downloads.sparkSession
    landing = StorageDirectory(spark, new_scratch_location(spark, "archives"))
    extract_files = partial(
        _extract_payload_files, landing.full_location(), splitting.payload_bytes
    )

    def read_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for download in zip(*batch.columns):
                for file in extract_files(*(value.as_py() for value in download)):
                    yield from read_options.rows(file)

    payloads = downloads.selectExpr(
        "download_id", "file_name", "lower(file_type)", "payload"
    )
    if _needs_repartition(downloads):
        payloads = repartition_evenly(payloads, "download_id")
    df = materialize(payloads.mapInArrow(read_payloads, read_options.schema()))
    extracted_df = df.filter("path IS NULL").drop("path")
    if not landing.has("."):
        return extracted_df
    staged_df = df.filter("path IS NOT NULL").selectExpr(
        "download_id", "source_file AS file_name", "'zip' AS file_type", "path"
    )
    return extracted_df.unionByName(_read_by_member(staged_df, read_options, splitting))


def _needs_repartition(downloads: DataFrame) -> bool:
    """Return whether the input files are too few and too small to use every core.

    Payloads are only shuffled in that case, where extraction costs far more than the shuffle.
    """
    spark = downloads.sparkSession
    files = downloads.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    sizes = (StorageDirectory(spark, unquote(file)).size() for file in files)
    return len(files) < cores and sum(sizes) < cores * TASK_BYTES


def _read_by_member(
    downloads: DataFrame, read_options: ReadOptions, splitting: SplitOptions
) -> DataFrame:
    """Read via `MemberSource`, replacing all rows of a failed file or archive with its error row."""
    spark = downloads.sparkSession
    manifest_path = StorageDirectory(
        spark, new_scratch_location(spark, "downloads")
    ).full_location()
    downloads.select(*Download._fields).write.parquet(manifest_path)
    spark.dataSource.register(MemberSource)
    options = {
        "reading": json.dumps(asdict(read_options)),
        "task_bytes": splitting.task_bytes,
    }
    df = materialize(
        spark.read.load(manifest_path, MemberSource.name(), **options).drop("path")
    )

    errors = df.filter("problem IS NOT NULL")
    failed_members = errors.groupBy("download_id").agg(
        *to_named_columns(faulty="collect_set(member_no)")
    )
    joined_df = lookup_join(df, failed_members, ["download_id"], "left")
    filtered_df = joined_df.filter(
        "member_no = 0 OR array_contains(faulty, 0) IS NOT TRUE"
    )
    valid_df = filtered_df.filter("array_contains(faulty, member_no) IS NOT TRUE")
    return valid_df.union(filtered_df.filter("problem IS NOT NULL").distinct()).select(
        *df.columns
    )


def _extract_payload_files(
    landing: str,
    max_bytes: int | None,
    download_id: int,
    name: str,
    file_type: str,
    payload: bytes,
) -> list[AccidentFile]:
    """Return the accident files in a payload, validating all of them before any is parsed."""
    source_file = AccidentFile(download_id, 0, name)
    if file_type == "csv":
        return [replace(source_file, open=partial(io.BytesIO, payload)).checked()]
    if file_type != "zip":
        return [replace(source_file, problem=UNSUPPORTED_FILE_TYPE)]
    try:
        members = source_file.members(io.BytesIO(payload))
        if max_bytes is None or sum(member.size for member in members) <= max_bytes:
            return [
                member
                for member in map(AccidentFile.checked, members)
                if member.is_wanted()
            ]
    except CorruptArchiveError:
        return [replace(source_file, problem=UNREADABLE_ARCHIVE)]
    # Each task attempt writes its own copy, so it never sees another attempt's partial file.
    staged_name = f"{uuid.uuid4().hex}.zip"
    fs, staging_dir = locate(landing)
    fs.create_dir(staging_dir)
    with fs.open_output_stream(f"{staging_dir}/{staged_name}") as stream:
        stream.write(payload)
    return [replace(source_file, path=f"{landing}/{staged_name}")]
