"""Builders for small synthetic test tables."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.prices import MID_MONTH_OHLC, NEAR_MONTH_OHLC, PRICE_OHLC
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS, to_ddl

Record = dict[str, Any]

MARKET_OPEN = datetime(2026, 3, 23, 9, 15)
EXPIRY = date(2026, 3, 26)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minute: float, day: int = 0) -> datetime:
    """Return MARKET_OPEN offset by the given minutes and days."""
    return MARKET_OPEN + timedelta(days=day, minutes=minute)


def spot_bar(ts: datetime | None, close: float | None, **changes: Any) -> Record:
    """Build a spot bar with all OHLC prices defaulting to `close`."""
    return {"ts": ts, **dict.fromkeys(PRICE_OHLC, close), "volume": 10, **changes}


def futures_bar(ts: datetime | None, close: float | None, **changes: Any) -> Record:
    """Build a futures bar with the OHLC prices of both legs defaulting to `close`."""
    return {
        "ts": ts,
        **dict.fromkeys([*NEAR_MONTH_OHLC, *MID_MONTH_OHLC], close),
        "near_month_expiry": EXPIRY,
        "mid_month_expiry": EXPIRY + timedelta(days=28),
        "near_month_volume": 10,
        "mid_month_volume": 5,
        **changes,
    }


def quote(
    ts: datetime | None, side: str | None, close: float | None, **changes: Any
) -> Record:
    """Build an option quote with all OHLC prices defaulting to `close`."""
    contract = {"expiry": EXPIRY, "strike": 20_000, "side": side, "oi": 100, "iv": 0.2}
    return {**spot_bar(ts, close), **contract, **changes}


def make_delivery_records(
    path: str, lines: Iterable[str], day: int = 0
) -> list[Record]:
    """Build the records for one file delivery: a header followed by the given lines."""
    return [
        {
            "file_path": path,
            "delivered_at": at(600, day),
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(["header", *lines], start=1)
    ]


def make_arrow_table(name: str, records: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build a raw Arrow table, defaulting `seq` to the record index and `symbol` to ABC."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in RAW_TABLE_SCHEMAS[name].items()
        }
    )
    rows = [
        {"seq": seq, "symbol": "ABC", "source_file": "made-up.csv", **record}
        for seq, record in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the schema of the named raw table."""
    return spark.createDataFrame(
        make_arrow_table(name, records), to_ddl(RAW_TABLE_SCHEMAS[name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all raw tables as Parquet, empty unless provided, and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, contents: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under `root` and return the root path."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def column(df: DataFrame, name: str, order_by: str = "seq") -> list[Any]:
    """Collect the values of one column, sorted by `order_by`."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def list_data_files(root: Path | str) -> set[str]:
    """Return relative file paths under `root`, skipping the hidden and metadata paths Spark ignores."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }
