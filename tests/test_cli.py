"""Tests for the command-line interface."""

import csv

import pytest

from tests.compare import assert_matches_reference_sql
from tests.rows import at, write_files, write_tables
from tickwarden.catalog import jobs
from tickwarden.cli import main


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        jobs()
    )


def test_run_writes_output_and_saves_result(spark, dirty_dir, tmp_path):
    arguments = [
        "--data",
        dirty_dir,
        "--out",
        str(tmp_path),
        "--save",
        f"{tmp_path}/result",
    ]
    assert main(["run", "latency_summary", *arguments]) == 0
    result = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_reference_sql(result, "latency_summary", dirty_dir)
    (file,) = tmp_path.glob("latency_summary/*.csv")
    p99_by_api = {
        row["api_name"]: row["p99_ms"]
        for row in csv.DictReader(file.read_text().split())
    }
    for row in result.collect():
        assert float(p99_by_api[row.api_name]) == pytest.approx(row.p99_ms, abs=0.00051)
        assert len(p99_by_api[row.api_name].split(".")[1]) <= 3


def test_audit_reports_gaps_in_source_directory(spark, tmp_path):
    contents = {
        "vendor/spot/ABC/day.csv": b"header\n2026-03-23 09:15:00,1,1,1,1,1\n",
        "calendar.csv": b"date,is_trading_day,start,end\n2026-03-23,True,09:15,09:16\n",
    }
    root = write_files(tmp_path, contents)
    data_dir = write_tables(tmp_path / "raw")
    inputs = [
        "--source",
        f"{root}/vendor",
        "--calendar",
        f"{root}/calendar.csv",
        "--data",
        data_dir,
    ]
    assert main(["audit", *inputs, "--out", f"{root}/out"]) == 0
    assert [
        gap.ts for gap in spark.read.parquet(f"{root}/out/vendor_gaps").collect()
    ] == [at(1)]


def test_serve_reports_missing_warehouse(spark, dirty_dir, tmp_path, caplog):
    arguments = [
        "--warehouse",
        str(tmp_path),
        "--data",
        dirty_dir,
        "--answers",
        f"{tmp_path}/out",
    ]
    assert main(["serve", *arguments]) == 1
    assert "There is no warehouse" in caplog.text


def test_rejects_out_option_for_job_without_output_files():
    with pytest.raises(SystemExit):
        main(["run", "bad_prices", "--data", "raw", "--out", "stored"])
