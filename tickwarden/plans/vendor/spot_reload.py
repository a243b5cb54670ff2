"""Reload late and corrected daily spot files by overwriting the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.operators.frames import SYMBOL_DAY_KEYS, with_trade_date
from tickwarden.operators.ordering import order_by_sequence
from tickwarden.operators.repairs import BEFORE_FILL, BEFORE_MEAN, undo_repairs
from tickwarden.operators.validation import (
    REPAIR_ROWS_AFTER,
    REPAIR_ROWS_BEFORE,
    validate_spot,
)
from tickwarden.plans.vendor.files import read_latest
from tickwarden.plans.warehouse.steps import store_quarantine
from tickwarden.sources.csv_formats import SPOT_CSV, parse_lines, rejected_lines
from tickwarden.sources.schemas import SPOT_FIELDS, to_ddl
from tickwarden.sources.tables import read_table
from tickwarden.storage.replacement import Replacement
from tickwarden.storage.scratch import stage, temporary_stages
from tickwarden.storage.table import TableSpec, Table
from tickwarden.storage.warehouse import Warehouse

FILE_ORDER = order_by_sequence("source_file", "position_no")

_RECEIVED_SCHEMA = {
    "source_file": "string",
    "position_no": "bigint",
    "origin": "string",
    "symbol": "string",
    **SPOT_FIELDS,
}
_REPLACED_PRICES_STRUCT = f"struct<{to_ddl(dict.fromkeys(PRICE_OHLC, 'double'))}>"

# Retain full precision and pre-repair prices so that any row can be revalidated.
RELOADABLE_SPOT_LAYOUT = TableSpec(
    {
        **_RECEIVED_SCHEMA,
        "anomaly_code": "int",
        "trade_date": "date",
        BEFORE_FILL: _REPLACED_PRICES_STRUCT,
        BEFORE_MEAN: _REPLACED_PRICES_STRUCT,
    },
    ("trade_date",),
    ("symbol", "ts", *FILE_ORDER.columns),
)


def reload_spot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validated spot history, apply the vendor's spot files, and return the result."""
    warehouse = Warehouse.at(spark, out_dir)
    store = Table(spark, f"{warehouse.root}/reloadable_spot", RELOADABLE_SPOT_LAYOUT)
    history = read_table(spark, data_dir, "spot_bars")
    with temporary_stages(spark):
        lines = read_latest(spark, data_dir, SPOT_CSV)
        parsed, *_ = run_concurrently(
            spark,
            lambda: stage(parse_lines(lines, SPOT_CSV)),
            lambda: store_history(store, history),
            lambda: store_quarantine(warehouse, "spot", history),
        )
        run_concurrently(
            spark,
            lambda: replace_files(store, lines.select("file_path"), parsed),
            lambda: warehouse["quarantine_lines"].overwrite(rejected_lines(parsed)),
        )
    return store.read().drop(BEFORE_FILL, BEFORE_MEAN)


def store_history(store: Table, bars: DataFrame) -> None:
    """Validate raw spot bars in file order and overwrite the table with the result."""
    history = bars.withColumnRenamed("seq", "position_no").withColumn(
        "origin", lit("history")
    )
    store.overwrite(validate_spot(history, arrival=FILE_ORDER))


def replace_files(store: Table, paths: DataFrame, parsed: DataFrame) -> None:
    """Replace all stored rows from the files in ``paths`` with the accepted lines in ``parsed``.

    A new file can change anomaly codes and repairs in adjacent files, so revalidation extends to
    their days but no further. Only date partitions containing changed rows are rewritten.
    """
    store.recover()
    files = stage(paths.filter(SPOT_CSV.owns_file()).distinct().toDF("source_file"))
    incoming = parsed.filter("accepted").selectExpr(
        "file_path AS source_file", "line_no AS position_no", "'vendor' AS origin", "*"
    )
    replacement = Replacement.of(
        store, files, with_trade_date(incoming.select(*_RECEIVED_SCHEMA))
    )
    affected_days = stage(
        replacement.disturbed_days(REPAIR_ROWS_AFTER, REPAIR_ROWS_BEFORE)
    )
    required_files = replacement.files_around(
        affected_days, REPAIR_ROWS_BEFORE, REPAIR_ROWS_AFTER
    )
    validated = validate_spot(
        stage(undo_repairs(replacement.rows_of(required_files))), arrival=FILE_ORDER
    )
    existing = store.read_folders(store.layout.folders_of(affected_days))
    store.replace_rows(
        *[
            df.join(affected_days, SYMBOL_DAY_KEYS, "left_semi")
            for df in (existing, validated)
        ]
    )
