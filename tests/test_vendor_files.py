"""Tests for vendor file reading, checksums and strict parsing. All file contents are synthetic."""

import hashlib
import time
from datetime import date

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.rows import at, column, make_delivery_records, make_dataframe, write_files
from tickwarden.operators.coverage import get_trading_sessions
from tickwarden.operators.deliveries import add_arrival_offsets, get_latest_deliveries
from tickwarden.plans.vendor.files import read_spot_files
from tickwarden.plans.vendor.ingest import ingest_folder
from tickwarden.sources import folder
from tickwarden.sources.csv_formats import (
    OPTIONS_CSV,
    SPOT_CSV,
    parse_files,
    parse_lines,
)
from tickwarden.sources.manifest import (
    build_manifest_from_files,
    build_manifest_from_lines,
)
from tickwarden.sources.tables import read_calendar_csv, read_table
from tickwarden.storage.footprint import compute_partition_stats
from tickwarden.storage.warehouse import Warehouse

LONG_TEXT = b"".join(b"line %d \xc3\xbc\r\n" % i for i in range(900))
FILE_CONTENTS = {
    "spot/A B+%41/plain.csv": LONG_TEXT,
    "spot/A/marked.csv": b"\xef\xbb\xbf" + LONG_TEXT,
    "spot/A/unterminated.csv": LONG_TEXT + b"\n\nlast",
    "spot/A/both.csv": b"\xef\xbb\xbfheader\nlast",
    "aux/short.csv": b"x\n",
}


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("piece_bytes", [10, 700, 10**6])
def test_lines_checksums_and_offsets_are_independent_of_split_size(
    spark, tmp_path, piece_bytes
):
    files = folder.build_inventory(
        spark, write_files(tmp_path / "from vendor%20", FILE_CONTENTS), piece_bytes
    )
    assert sorted(folder.read_lines(files).collect()) == sorted(
        (path, line_no, line)
        for path, content in FILE_CONTENTS.items()
        for line_no, line in enumerate(content.decode().split("\n"), start=1)
        if line
    )
    assert sorted(build_manifest_from_files(files).collect()) == sorted(
        (path, path.split("/")[-1], hashlib.sha256(content).hexdigest(), len(content))
        for path, content in FILE_CONTENTS.items()
    )
    assert column(add_arrival_offsets(files), "offset", "file_path") == [
        0,
        0,
        900,
        902,
        1802,
    ]


def test_landed_files_read_back_unchanged(spark, small_batches):
    texts = ['a,"b', "", "\r", " ü ", "\\n", "x" * 50_000, "last"]
    paths = [
        "spot/_A/.b.csv",
        "spot/a=b c+~*%2F:ü/x.csv",
        "../up.csv",
        "/top.csv",
        "top.csv",
    ]
    paths += ["top.csv/inside.csv", f"spot/{'long' * 90}.csv"]
    lines = make_dataframe(
        spark,
        "vendor_lines",
        [line for path in paths for line in make_delivery_records(path, texts)],
    )
    files = folder.build_inventory(spark, folder.land_files(lines))
    assert_same_rows(
        folder.read_lines(files), lines.filter("line_text != ''").drop("delivered_at")
    )
    assert_same_rows(build_manifest_from_files(files), build_manifest_from_lines(lines))
    assert column(files.filter("name = file_path"), "name", "name") == [
        "spot/_A/.b.csv",
        "top.csv",
    ]


def test_landing_preserves_line_numbers_across_gaps(spark):
    lines = make_dataframe(
        spark, "vendor_lines", make_delivery_records("aux/vix.csv", "abcdefghijkl")
    )
    lines = lines.filter("line_no IN (2, 4, 5, 13)").drop("delivered_at")
    assert_same_rows(
        folder.read_lines(folder.build_inventory(spark, folder.land_files(lines))),
        lines,
    )


def test_missing_directory_or_modified_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folder.build_inventory(spark, str(tmp_path / "missing"))
    files = folder.build_inventory(spark, write_files(tmp_path, FILE_CONTENTS))
    write_files(tmp_path, {"spot/A/marked.csv": b"cut short"})
    with pytest.raises(PythonException, match="has changed"):
        folder.read_lines(files).collect()


def test_rejected_lines_include_rejection_reason(spark):
    expected_reasons = {
        "2026-03-23 09:15:00,1,2.5,-0.5,,7\r": None,
        "2026-03-23 09:15:00,1,2,3,4": "wrong number of fields",
        "2026-03-23 09:15:00,1,2,3,4,5,": "wrong number of fields",
        "2026-03-23 09:15:00,NaN,2,3,4,5": "malformed field",
        "2026-03-23 09:15:00,1,2,3,4,5.0": "malformed field",
        "2026-03-23 09:15:00,1,2,3,4,5\r\r": "malformed field",
        ",1,2,3,4,5": "malformed field",
        "2026-02-29 09:15:00,1,2,3,4,5": "impossible date or time",
        "2026-03-23 09:15:60,1,2,3,4,5": "impossible date or time",
    }
    lines = make_dataframe(
        spark,
        "vendor_lines",
        make_delivery_records("spot/ABC/x.csv", [*expected_reasons, "", "\r"]),
    )
    parsed_rows = parse_lines(lines, SPOT_CSV).orderBy("line_no").collect()
    assert [line.reason for line in parsed_rows] == list(expected_reasons.values())
    assert [parsed_rows[0][name] for name in SPOT_CSV.fields] == [
        at(0),
        1,
        2.5,
        -0.5,
        None,
        7,
    ]
    assert [line.line_text for line in parsed_rows[1:]] == list(expected_reasons)[1:]


def test_expiry_is_parsed_from_file_name(spark):
    valid_name = "2026-03-23_2026-03-26"
    names = [valid_name, "2026-03-23_2026-04-31", "2026-03-26", f"x{valid_name}"]
    quote_lines = ["2026-03-23 09:15:00,100,CE,1,1,1,1,1,1,0.2"]
    lines = [
        line
        for name in names
        for line in make_delivery_records(f"options/A/{name}.csv", quote_lines)
    ]
    parsed_df = parse_lines(make_dataframe(spark, "vendor_lines", lines), OPTIONS_CSV)
    assert column(parsed_df, "expiry", "file_path") == [
        date(2026, 3, 26),
        None,
        None,
        None,
    ]
    assert column(parsed_df, "accepted", "file_path") == [True, False, False, False]


def test_option_side_is_parsed_verbatim(spark):
    sides = ['"CE"', '"', " PE ", " ", "#", "\\", "a\rb", "ＣＥ", "null", ""]
    texts = [f"2026-03-23 09:15:00,1,{side},1,1,1,1,1,1,1" for side in sides]
    lines = make_dataframe(
        spark,
        "vendor_lines",
        make_delivery_records("options/A/2026-03-23_2026-03-26.csv", texts),
    )
    assert column(parse_lines(lines, OPTIONS_CSV), "side", "line_no") == [
        *sides[:-1],
        None,
    ]


def test_parsing_does_not_open_files_of_other_formats(spark, tmp_path):
    files = folder.build_inventory(spark, write_files(tmp_path, FILE_CONTENTS))
    write_files(tmp_path, dict.fromkeys(FILE_CONTENTS, b""))
    assert parse_files(files, OPTIONS_CSV).collect() == []


def test_arrival_order_follows_file_path_and_line_number(spark, tmp_path, tiny_groups):
    symbols = ["A", "A-B", "A0", "a"]
    contents = {
        f"spot/{symbol}/{day}.csv": b"x\n" * day
        for symbol in symbols
        for day in range(1, 12)
    }
    files = folder.build_inventory(
        spark, write_files(tmp_path, FILE_CONTENTS | contents)
    )
    lines_with_offsets = folder.read_lines(add_arrival_offsets(files))
    rows = sorted(lines_with_offsets.filter("file_path LIKE 'spot/%'").collect())
    sequence_numbers = [row.offset + row.line_no for row in rows]
    assert sequence_numbers == sorted(set(sequence_numbers))


def test_rejected_lines_are_quarantined_verbatim(spark, dirty_dir, tmp_path):
    rejected_df = read_spot_files(spark, dirty_dir, str(tmp_path)).filter(
        "NOT accepted"
    )
    lines = get_latest_deliveries(read_table(spark, dirty_dir, "vendor_lines")).drop(
        "delivered_at"
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path))["quarantine_lines"].read().drop("reason"),
        lines.join(rejected_df, ["file_path", "line_no"], "left_semi"),
    )


def test_reads_calendar_from_csv(spark, tmp_path):
    content = b"date,open,start,end\n2026-03-23,True,09:15,15:30\n2026-03-24,False,09:15,15:30\n"
    calendar = read_calendar_csv(
        spark, write_files(tmp_path, {"calendar.csv": content})
    )
    assert get_trading_sessions(calendar).collect() == [(date(2026, 3, 23), 555, 930)]


def test_ingests_csv_directory(spark, tmp_path):
    contents = {
        "spot/ABC/2026-03-24.csv": b"header\n2026-03-24 09:15:00,9,9,9,9,1\nremark\n",
        "spot/ABC/2026-03-23.csv": b"header\n2026-03-23 09:15:00,5,5,5,5,1\n",
        "spot/ABC/2026-03-25.csv.tmp": b"header\n2026-03-25 09:15:00,5,5,5,5,1\n",
        "aux/flows.csv": b"header\n2026-03-23,1.5,-2\n",
    }
    source_dir = write_files(tmp_path / "source", contents)
    warehouse = ingest_folder(spark, source_dir, str(tmp_path / "warehouse"))
    assert column(spark.table("v_spot"), "close_px") == [5, 7]
    assert column(warehouse["quarantine_lines"].read(), "line_text", "line_no") == [
        "remark"
    ]
    assert warehouse["manifest"].read().count() == 3

    flows = warehouse["fii_dii"]
    flows.read().write.parquet(flows.path, mode="append")
    partition_stats = {
        row.folder: row for row in compute_partition_stats(warehouse).collect()
    }
    day_stats = partition_stats["spot/trade_date=2026-03-23"]
    parquet_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("warehouse/spot/*/*.parquet")
    )
    csv_bytes = sum(map(len, list(contents.values())[:2]))
    assert (day_stats.n_files, day_stats.table_bytes, day_stats.csv_bytes) == (
        1,
        parquet_bytes,
        csv_bytes,
    )
    assert [name for name, row in partition_stats.items() if row.needs_compaction] == [
        "fii_dii"
    ]


def test_ingestion_includes_all_files_and_records_full_elapsed_time(spark, tmp_path):
    names = [
        "ABC/2026-03-23",
        ".SPX/2026-03-23",
        "_IDX/2026-03-23",
        "ABC/_fix",
        "ABC/.late",
    ]
    contents = {
        f"spot/{name}.csv": b"header\n2026-03-23 09:15:00,5,5,5,5,1\n" for name in names
    }
    contents["spot/ABC/empty.csv"] = b""
    source_dir = write_files(tmp_path / "source", contents)
    start_time = time.monotonic()
    warehouse = ingest_folder(spark, source_dir, str(tmp_path / "warehouse"))
    elapsed = time.monotonic() - start_time
    assert column(spark.table("v_spot"), "symbol") == [
        ".SPX",
        "ABC",
        "ABC",
        "ABC",
        "_IDX",
    ]
    assert column(warehouse["manifest"].read(), "file_path", "file_path") == sorted(
        contents
    )
    run = warehouse["runs"].read().filter("source_table = 'spot'").first()
    assert run.n_rows == 5 and run.elapsed_seconds > 0.75 * elapsed
