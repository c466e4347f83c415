"""Tests for reading downloads. The files are synthetic, and some are deliberately corrupted."""

import csv
import hashlib
import io
import os
import random
import tracemalloc
import zipfile
from collections import Counter
from unittest.mock import Mock

import pytest
from lanternway.queries import accidents
from lanternway.sources import member_source
from lanternway.sources.csv_blocks import BLOCK_BYTES, parse_columns, iter_record_blocks
from lanternway.sources.downloads import (
    SplitOptions,
    list_downloads,
    parse_downloads,
    unpack_archives,
)
from lanternway.sources.member_source import Download, MemberSource, StorageError
from lanternway.storage.table import Table
from tests.builders import (
    HEADERS,
    make_csv_bytes,
    make_download,
    make_landed_df,
    collect_sorted,
    make_zip_bytes,
)
from tests.comparing import iter_plan_nodes
from tests.plain_reading import reference_read_records, reference_unpack_archives


def test_list_downloads_orders_files_by_modification_time(spark, tmp_path):
    for mtime, name in enumerate(["b.ZIP", "a.csv"], start=1):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    downloads_df = list_downloads(spark, str(tmp_path))
    assert collect_sorted(
        downloads_df, "download_id", "file_name", "file_type", "path"
    ) == [
        (1, "b.ZIP", "ZIP", f"file:{tmp_path}/b.ZIP"),
        (2, "a.csv", "csv", f"file:{tmp_path}/a.csv"),
    ]


def test_single_archive_is_split_across_tasks_without_shuffle(spark, tmp_path):
    members = {f"A1_{i:02}.csv".encode(): bytes([i]) * 100 for i in range(1, 13)}
    (tmp_path / "year.zip").write_bytes(make_zip_bytes(members))
    downloads_df = list_downloads(spark, f"{tmp_path}/*.zip").select(*Download._fields)
    downloads_df.write.parquet(listing_path := f"file:{tmp_path}/listing")
    spark.dataSource.register(MemberSource)
    for task_bytes, members_per_task in ((0, 1), (300, 3)):
        parts_df = spark.read.load(
            listing_path, "accident_files", task_bytes=task_bytes
        )
        assert collect_sorted(parts_df, "content", "spark_partition_id()") == [
            (content, i // members_per_task)
            for i, content in enumerate(members.values())
        ]
    assert "Exchange" not in [node.nodeName() for node in iter_plan_nodes(parts_df)]


def test_splitting_by_member_matches_unsplit_read(spark, tmp_path):
    small_csv = make_csv_bytes([{"age": i} for i in range(3)])
    large_csv = make_csv_bytes(
        [{"age": i, "gender": "事" * 999} for i in range(1500)], ["age", "gender"]
    )
    members = {
        b"A1.csv": small_csv,
        b"y.txt": b"intact",
        b"A2.csv": large_csv + b"\xff",
        b"z.txt": b"intact",
    }
    files = {
        "事故 1%.zip": make_zip_bytes(members),
        "b.zip": make_zip_bytes(members).replace(b"intact", b"broken"),
        "c.ZIP": make_zip_bytes(members)[:-30],
        "d.zip": b"PK",
        "e.csv": small_csv,
        "f.csv": large_csv + b"\xe4",
        "g.json": b"{}",
        "h.zip": make_zip_bytes({}),
    }
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    rows = [
        (i, None, name, name.split(".")[1], files[name])
        for i, name in enumerate(files, 1)
    ]
    payloads_df = make_landed_df(spark, "accident_downloads", rows)
    headers_df = make_landed_df(spark, "csv_headers", HEADERS)

    unsplit_rows = collect_sorted(
        parse_downloads(
            payloads_df, headers_df, splitting=SplitOptions(payload_bytes=None)
        )
    )
    assert Counter((row[0], row[1], row[3]) for row in unsplit_rows) == {
        (1, 1, None): 4,
        (1, 3, "not_utf8"): 1,
        **{(download_id, 0, "unreadable_archive"): 1 for download_id in (2, 3, 4)},
        (5, 0, None): 4,
        (6, 0, "not_utf8"): 1,
        (7, 0, "unsupported_file_type"): 1,
    }
    per_member_split = SplitOptions(payload_bytes=0, task_bytes=0)
    for downloads_df in (payloads_df, list_downloads(spark, str(tmp_path))):
        assert (
            collect_sorted(
                parse_downloads(downloads_df, headers_df, splitting=per_member_split)
            )
            == unsplit_rows
        )
    assert collect_sorted(
        unpack_archives(payloads_df, per_member_split)
    ) == collect_sorted(unpack_archives(payloads_df))


def test_filesystem_error_is_not_reported_as_corrupt_archive(monkeypatch):
    failing_file = Mock(
        wraps=io.BytesIO(make_zip_bytes({b"A1.csv": b""})),
        read=Mock(side_effect=OSError),
    )
    filesystem = Mock(open_input_file=lambda _: failing_file)
    monkeypatch.setattr(member_source, "locate", lambda path: (filesystem, path))
    with pytest.raises(StorageError):
        Download(1, "a.zip", "zip", "a.zip").files()


def test_csv_parsing_matches_stdlib_for_any_block_size():
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(
            rng.choices(['"', '""', ",", ",", "\n", "\r\n", "a", "事", " "], k=30)
        )
        expected_rows = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[
            :-2
        ]
        blocks = iter_record_blocks(
            io.BytesIO(text.encode()), footers=2, size=rng.randint(1, 40)
        )
        actual_rows = [
            list(row)
            for records in blocks
            for row in zip(
                *(column.to_pylist() for column in parse_columns(records, 2))
            )
        ]
        assert actual_rows == [[*row, ""][:2] for row in expected_rows], text


def test_peak_memory_does_not_scale_with_uncompressed_size():
    zip_buffer = io.BytesIO()
    megabyte = (b"x" * 1023 + b"\n") * 1024
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("A1.csv", megabyte * 100)
    tracemalloc.start()
    record_count = sum(
        map(len, iter_record_blocks(zipfile.ZipFile(zip_buffer).open("A1.csv")))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 102_400 and peak_bytes < 10 * BLOCK_BYTES


def test_multi_block_member_is_read_completely(spark):
    content = make_csv_bytes(
        [{"age": i, "gender": "事" * 999} for i in range(3000)], ["age", "gender"]
    )
    downloads_df = make_landed_df(
        spark,
        "accident_downloads",
        [make_download(1, "zip", make_zip_bytes({b"A1.csv": content}))],
    )
    parts = collect_sorted(unpack_archives(downloads_df), "part_no", "content")
    assert len(parts) == 3 and b"".join(part for _, part in parts) == content
    headers_df = make_landed_df(spark, "csv_headers", HEADERS)
    records_df = parse_downloads(downloads_df, headers_df).filter("record_no > 0")
    assert collect_sorted(records_df, "record_no", "int(age)") == [
        (i + 1, i) for i in range(3000)
    ]
    assert parse_downloads(downloads_df, headers_df, headers_only=True).count() == 1


def test_small_downloads_are_distributed_across_partitions(spark):
    downloads = [make_download(i, "csv", make_csv_bytes([])) for i in range(40)]
    downloads_df = make_landed_df(spark, "accident_downloads", downloads).coalesce(1)
    parsed_df = parse_downloads(
        downloads_df, make_landed_df(spark, "csv_headers", HEADERS)
    )
    assert len(set(collect_sorted(parsed_df, "spark_partition_id()"))) > 4


def test_landed_archive_members_match_stdlib(spark, data_dir):
    expected = [
        (download_id, member_no, len(content), hashlib.sha256(content).hexdigest())
        for download_id, member_no, content in sorted(
            reference_unpack_archives(data_dir)
        )
        if member_no
    ]
    assert (
        collect_sorted(accidents.archive_members(spark, data_dir).drop("member_name"))
        == expected
    )


def test_landed_csv_records_match_stdlib(spark, data_dir):
    assert collect_sorted(accidents.accident_csv_read(spark, data_dir)) == list(
        reference_read_records(data_dir)
    )


def test_file_report_covers_every_landed_file(spark, data_dir):
    report_df = accidents.accident_file_report(spark, data_dir)
    files_df = report_df.filter("problem IS NULL OR problem = 'not_utf8'")
    expected = sorted(file[:2] for file in reference_unpack_archives(data_dir))
    assert collect_sorted(files_df, "download_id", "member_no") == expected


def test_inventory_counts_records_per_landed_file(spark, data_dir):
    inventory = (
        accidents.accident_file_inventory(spark, data_dir)
        .filter("records > 0")
        .collect()
    )
    expected = Counter(record[:2] for record in reference_read_records(data_dir))
    assert {row[:2]: row.records for row in inventory} == expected
    assert all(row.first_day <= row.last_day for row in inventory if row.valid_records)
    assert 0 < sum(row.valid_records for row in inventory) < expected.total()
