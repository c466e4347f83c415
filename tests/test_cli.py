"""CLI tests that run commands sequentially against one warehouse, as a scheduler would."""

import shutil
from dataclasses import replace

import pyarrow.compute as pc
import pytest

from lanternway.cli import main
from lanternway.jobs.markets import RiskTables
from lanternway.storage.table import Table


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    """Return CLI arguments for a warehouse preloaded with accidents and markets."""
    warehouse_args = ["--warehouse", str(tmp_path_factory.mktemp("warehouse"))]
    for job in ("backfill", "markets"):
        assert main([job, "--data", small, *warehouse_args]) == 0
    return warehouse_args


def test_weather_command_fails_for_year_without_data(small, loaded, tmp_path):
    args = ["--data", small, *loaded, "--stage", str(tmp_path), "--today", "2026-08-05"]
    assert main(["weather", *args, "--import-hours", "--years", "1999"]) == 1


def test_sql_command_binds_parameters(loaded, capsys):
    query = "SELECT accident_weekday FROM dim_day WHERE accident_date = :day"
    assert main(["sql", query, *loaded, "--param", "day", "2024-01-01"]) == 0
    assert "星期一" in capsys.readouterr().out


@pytest.mark.parametrize("arguments", [["load_quality", "--year", "2024"]])
def test_query_command_rejects_unsupported_filter(spark, small, arguments):
    assert main(["query", *arguments, "--data", small]) == 1


def test_extend_calendar_publish_and_query_end_to_end(
    spark, small, loaded, tmp_path, capsys
):
    warehouse_args = [
        "--warehouse",
        str(shutil.copytree(loaded[1], tmp_path / "warehouse")),
    ]
    marts_args = ["--marts", f"{tmp_path}/marts"]
    risk_args = ["--risk", f"{tmp_path}/risk"]
    common_args = ["--data", small, *warehouse_args]
    assert main(["extend-calendar", *common_args, "--end", "2027-12-31"]) == 0
    assert main(["cycle", *common_args, *marts_args, *risk_args]) == 0
    assert (
        main(
            [
                "area-page",
                *common_args,
                *risk_args,
                "--output",
                str(tmp_path),
                "--region",
                "北部",
            ]
        )
        == 0
    )
    assert not Table(spark, f"{tmp_path}/trend").read().isEmpty()
    capsys.readouterr()
    query = (
        "SELECT max(day_id) FROM dim_day WHERE EXISTS (SELECT * FROM quarterly_deaths)"
    )
    assert main(["sql", query, *warehouse_args, *marts_args]) == 0
    assert "20271231" in capsys.readouterr().out


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)
