"""Sequential, Spark-free reference reader for landed downloads, used for expected test results."""

import csv
import io
import zipfile

import pyarrow.parquet as pq

from lanternway.sources.landing import ACCIDENT_FIELDS


def reference_unpack_archives(data_dir):
    """Yield (download_id, member_no, content) for each accident file."""
    for row in pq.read_table(f"{data_dir}/accident_downloads.parquet").to_pylist():
        payload = io.BytesIO(row["payload"])
        if row["file_type"].lower() == "csv":
            yield row["download_id"], 0, row["payload"]
        elif row["file_type"].lower() == "zip" and zipfile.is_zipfile(payload):
            archive = zipfile.ZipFile(payload)
            for member_no, name in enumerate(archive.namelist(), start=1):
                if name.endswith(".csv") and ("A1" in name or "A2" in name):
                    yield row["download_id"], member_no, archive.read(name)


def reference_read_records(data_dir):
    """Yield the records of each UTF-8 accident file in landing order, excluding footer rows."""
    headers = pq.read_table(f"{data_dir}/csv_headers.parquet").to_pylist()
    header_by_field = {row["field_name"]: row["header_text"] for row in headers}
    for download_id, member_no, content in sorted(reference_unpack_archives(data_dir)):
        if content.decode(errors="ignore").encode() == content:
            records = list(
                csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            )
            for record_no, record in enumerate(records[:-2], start=1):
                values = (
                    (record.get(header_by_field[name]) or "").strip() or None
                    for name in ACCIDENT_FIELDS
                )
                yield download_id, member_no, record_no, *values
