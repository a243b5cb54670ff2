"""Nightly incremental refresh of an existing warehouse from new and corrected vendor files.

Stored prices are repaired and downcast, so a refreshable warehouse also retains the raw rows.
Arrival order within each feed is defined by ``source_file``, then ``seq``.

Each symbol is recomputed from the first day a changed file can affect. All later days must be
recomputed too, because snapshot IDs are sequential across the full history. Within that range,
only partitions containing changed rows are rewritten.
"""

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit

from tickwarden.concurrency import map_concurrently, run_concurrently
from tickwarden.operators.chain import CONTRACT_KEYS
from tickwarden.operators.frames import (
    SYMBOL_DAY_KEYS,
    with_trade_date,
    filter_flagged,
    join_aggregate,
    union_all,
)
from tickwarden.operators.legs import unpivot_futures
from tickwarden.operators.ordering import order_by_sequence
from tickwarden.operators.quarantine import (
    RULES_BY_TABLE,
    filter_valid_rows,
    filter_rejected_rows,
)
from tickwarden.operators.series import Series
from tickwarden.operators.snapshots import validate_and_number
from tickwarden.operators.triangulation import validate_triangulation
from tickwarden.operators.validation import REPAIR_ROWS_AFTER, REPAIR_ROWS_BEFORE
from tickwarden.plans.vendor.files import read_latest
from tickwarden.plans.vendor.ingest import read_files
from tickwarden.plans.warehouse.build import (
    rebuild,
    reporting_failure,
    summarize,
    write_report,
)
from tickwarden.plans.warehouse.steps import build_audit_rows
from tickwarden.sources import folder
from tickwarden.sources.csv_formats import FORMATS
from tickwarden.sources.manifest import build_manifest_from_files
from tickwarden.sources.tables import FEED_TABLES, Markets, read_markets
from tickwarden.storage.files import read_text_file, write_text_file
from tickwarden.storage.replacement import Replacement
from tickwarden.storage.scratch import stage, temporary_stages
from tickwarden.storage.warehouse import (
    MAIN_TABLES,
    TABLES,
    Warehouse,
    WarehouseNotReady,
)

_FILE_ORDER = order_by_sequence("source_file", "stored_seq")
# Quote columns required by the cross-market checks.
_CROSS_CHECK_QUOTE_COLUMNS = ["seq", *CONTRACT_KEYS, "ts", "close_px"]


def refresh_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from historical data, apply the vendor deliveries, and summarize it.

    ``n_vendor`` counts the rows that originate from a vendor delivery.
    """
    warehouse = Warehouse.at(spark, out_dir)
    rebuild(warehouse, data_dir)
    make_refreshable(warehouse, read_markets(spark, data_dir))
    is_vendor_row = col("seq") > _read_last_seq(warehouse)
    with temporary_stages(spark):
        refresh_folder(
            spark, folder.land_files(read_latest(spark, data_dir)), warehouse.root
        )
    return summarize(warehouse, count_if(is_vendor_row).alias("n_vendor"))


def make_refreshable(warehouse: Warehouse, markets: Markets) -> None:
    """Enable incremental refresh of a built warehouse by storing its raw source rows.

    Symbols whose rows did not arrive in file order are revalidated in that order.
    """
    spark = warehouse.spark
    start_time = time.monotonic()
    warehouse.open_views()

    def write_received(name: str, rows: DataFrame) -> DataFrame:
        return warehouse[f"received_{name}"].overwrite(
            with_trade_date(filter_valid_rows(rows, RULES_BY_TABLE[name]))
        )

    def build_noop_replacement(name: str, rows: DataFrame) -> Replacement:
        empty_df = rows.limit(0)
        return Replacement.of(
            warehouse[f"received_{name}"], empty_df.select("source_file"), empty_df
        )

    with warehouse.building(then="refreshable"), temporary_stages(spark):
        received = Markets(**map_concurrently(spark, write_received, markets._asdict()))
        tables_with_seq = [
            *MAIN_TABLES,
            *(f"quarantine_{name}" for name in MAIN_TABLES),
        ]
        seq_values = union_all(
            warehouse[name].read().select("seq") for name in tables_with_seq
        )
        write_text_file(
            spark,
            _last_seq_path(warehouse),
            str(seq_values.agg(F.max("seq")).first()[0] or 0),
        )

        start_days = stage(
            union_all(map(_find_first_out_of_order_days, received.feeds().values()))
        )
        if not start_days.isEmpty():
            feeds = map_concurrently(spark, build_noop_replacement, received.feeds())
            _revalidate(warehouse, feeds, received.vix, start_days, start_days)
            write_report(warehouse, "make_refreshable", start_time)


def refresh_folder(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> Warehouse:
    """Apply the files in a source folder whose checksums are not yet in the manifest.

    A market file replaces all rows with the same source file name; a file under ``aux/`` replaces
    the dates it contains. The manifest is written last, so an interrupted refresh can be completed
    by rerunning it on the same folder. The warehouse is unavailable to readers until then.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    start_time = time.monotonic()
    if warehouse.state() not in ("refreshable", "refreshing"):
        raise WarehouseNotReady(f"{warehouse_dir} has not been made refreshable.")
    with reporting_failure(warehouse), temporary_stages(spark):
        for name in TABLES:
            warehouse[name].recover()
        inventory = folder.build_inventory(spark, source_dir)
        manifest = warehouse["manifest"].read()
        changed_files = stage(
            inventory.join(manifest, ["file_path", "sha256"], "left_anti")
        )
        with warehouse.building("refreshing", then="refreshable"):
            if not changed_files.isEmpty():
                _apply_files(warehouse, changed_files, start_time)
    warehouse.open_views()
    return warehouse


def _apply_files(warehouse: Warehouse, files: DataFrame, start_time: float) -> None:
    spark = warehouse.spark
    last_seq = _read_last_seq(warehouse)
    incoming, rejected_lines = read_files(files, FORMATS, last_seq)
    files_by_feed = {
        feed: files.filter(FORMATS[feed].owns_file()).selectExpr(
            "file_path AS source_file"
        )
        for feed in FEED_TABLES
    }
    new_vix = with_trade_date(incoming["vix"])
    flows = incoming["fii_dii"]
    flows = flows.withColumnRenamed("flow_date", "trade_date")

    def build_replacement(name: str, rows: DataFrame) -> Replacement:
        new_rows = with_trade_date(filter_valid_rows(rows, RULES_BY_TABLE[name]))
        return Replacement.of(
            warehouse[f"received_{name}"], files_by_feed[name], new_rows
        )

    feeds = map_concurrently(
        spark, build_replacement, {name: incoming[name] for name in FEED_TABLES}
    )
    old_vix = warehouse["received_vix"].read()
    vix_days = stage(new_vix.select("trade_date").distinct())
    vix = union_all([old_vix.join(vix_days, "trade_date", "left_anti"), new_vix])
    changed_vix_days = _find_changed_vix_days(
        old_vix.join(vix_days, "trade_date", "left_semi"), new_vix
    )
    _revalidate(
        warehouse,
        feeds,
        vix,
        _find_affected_bar_days(feeds, changed_vix_days),
        _find_affected_quote_days(feeds),
    )

    def replace_received(feed: Replacement) -> None:
        feed.store.replace_rows(feed.outdated_rows(), feed.added, ["source_file"])

    replace = partial(_replace_matching, warehouse)
    rejected_by_feed = {
        name: filter_rejected_rows(incoming[name], RULES_BY_TABLE[name])
        for name in FEED_TABLES
    }
    run_concurrently(
        spark,
        *[partial(replace_received, feed) for feed in feeds.values()],
        *[
            partial(
                replace,
                f"quarantine_{feed}",
                files_by_feed[feed],
                rejected_by_feed[feed],
            )
            for feed in feeds
        ],
        *[
            partial(replace, name, vix_days, new_vix)
            for name in ("vix", "received_vix")
        ],
        partial(replace, "fii_dii", flows.select("trade_date"), flows),
        partial(replace, "quarantine_lines", files.select("file_path"), rejected_lines),
    )
    write_report(warehouse, "refresh_folder", start_time)
    n_lines = files.agg(F.sum("n_lines")).first()[0]
    write_text_file(spark, _last_seq_path(warehouse), str(last_seq + n_lines))
    replace("manifest", files.select("file_path"), build_manifest_from_files(files))


def _replace_matching(
    warehouse: Warehouse, name: str, keys: DataFrame, rows: DataFrame
) -> None:
    table = warehouse[name]
    table.replace_rows(table.read().join(keys, keys.columns, "left_semi"), rows)


def _find_changed_vix_days(old_vix: DataFrame, new_vix: DataFrame) -> DataFrame:
    """Return the dates of VIX readings that appear in only one of the two inputs."""
    compare_columns = ["trade_date", "ts", "vix_close"]
    combined = union_all(
        rows.select(*compare_columns).distinct() for rows in (old_vix, new_vix)
    )
    return (
        combined.groupBy(*compare_columns)
        .count()
        .filter("count = 1")
        .select("trade_date")
    )


def _find_affected_quote_days(feeds: Mapping[str, Replacement]) -> DataFrame:
    """Return the days per symbol affected by changed option files.

    The window is unbounded because a contract's next quote can be in any later file.
    """
    return feeds["options"].disturbed_days(0, Window.unboundedFollowing)


def _find_affected_bar_days(
    feeds: Mapping[str, Replacement], changed_vix_days: DataFrame
) -> DataFrame:
    """Return the days per symbol whose spot and futures bars need revalidation.

    A bar's validation depends on neighbouring bars, option quotes and VIX readings.
    """
    bar_feeds = [feeds[market] for market in ("spot", "futures")]
    return union_all(
        [
            *[
                feed.disturbed_days(REPAIR_ROWS_AFTER, REPAIR_ROWS_BEFORE)
                for feed in bar_feeds
            ],
            _find_affected_quote_days(feeds),
            feeds["spot"]
            .remaining.join(changed_vix_days, "trade_date", "left_semi")
            .select(*SYMBOL_DAY_KEYS),
        ]
    )


@dataclass(frozen=True)
class _Rework:
    """The range of historical data to recompute.

    Attributes:
        starts: each symbol's first affected day, in the ``start`` column.
        days: each symbol's trading days on or after its start.
        is_recent: a ``trade_date`` predicate that prunes partitions before the earliest start.
    """

    starts: DataFrame
    days: DataFrame
    is_recent: Column

    @classmethod
    def of(cls, feeds: Iterable[Replacement], disturbed: DataFrame) -> "_Rework":
        start_days = stage(
            disturbed.groupBy("symbol").agg(F.min("trade_date").alias("start"))
        )
        file_summaries = union_all(feed.outline for feed in feeds).join(
            start_days, "symbol"
        )
        days = stage(
            file_summaries.filter("trade_date >= start")
            .select(*SYMBOL_DAY_KEYS)
            .distinct()
        )
        earliest_start = start_days.agg(F.min("start")).first()[0]
        return cls(start_days, days, col("trade_date") >= lit(earliest_start))

    def eves(self, feed: Replacement) -> DataFrame:
        earlier_days = feed.remaining.join(self.starts, "symbol").filter(
            "trade_date < start"
        )
        return earlier_days.groupBy("symbol").agg(
            F.max("trade_date").alias("trade_date")
        )

    def bars(self, feed: Replacement) -> DataFrame:
        """Return the input bars, looking back to the previous trading day for price changes."""
        days_with_lookback = self.days.union(self.eves(feed))
        return feed.rows_of(
            feed.files_around(days_with_lookback, REPAIR_ROWS_BEFORE, REPAIR_ROWS_AFTER)
        )

    def quotes(self, feed: Replacement) -> DataFrame:
        """Return the input quotes, including each expiry's full history for price changes."""
        affected_files = feed.remaining.join(self.days, SYMBOL_DAY_KEYS, "left_semi")
        return feed.rows_of(
            feed.remaining.join(affected_files, ["symbol", "expiry"], "left_semi")
        )

    def on_days(self, validated: DataFrame) -> DataFrame:
        rows_in_range = validated.join(self.days, SYMBOL_DAY_KEYS, "left_semi")
        return rows_in_range.withColumn("seq", col("stored_seq")).drop("stored_seq")

    def store(self, warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
        def replace_days(name: str, rows: DataFrame) -> None:
            recent = warehouse[name].read().filter(self.is_recent)
            outdated = recent.join(self.days, SYMBOL_DAY_KEYS, "left_semi")
            warehouse[name].replace_rows(outdated, rows, SYMBOL_DAY_KEYS)

        map_concurrently(warehouse.spark, replace_days, tables)


def _revalidate(
    warehouse: Warehouse,
    feeds: Mapping[str, Replacement],
    vix: DataFrame,
    disturbed: DataFrame,
    affected_quote_days: DataFrame,
) -> None:
    """Recompute the market tables, starting from each symbol's first day in ``disturbed``.

    Stored quotes depend on no other feed, so they are recomputed only from each symbol's first day
    in ``affected_quote_days``.
    """
    run_concurrently(
        warehouse.spark,
        partial(_revalidate_bars, warehouse, feeds, vix, disturbed),
        partial(_revalidate_quotes, warehouse, feeds["options"], affected_quote_days),
    )


def _revalidate_bars(
    warehouse: Warehouse,
    feeds: Mapping[str, Replacement],
    vix: DataFrame,
    disturbed: DataFrame,
) -> None:
    scope = _Rework.of(feeds.values(), disturbed)

    def stage_input(name: str, feed: Replacement) -> DataFrame:
        if name == "options":
            return stage(
                _renumber_in_file_order(scope.quotes(feed)).select(
                    *_CROSS_CHECK_QUOTE_COLUMNS
                )
            )
        return stage(_renumber_in_file_order(scope.bars(feed)))

    inputs = map_concurrently(warehouse.spark, stage_input, feeds)
    markets = Markets(**inputs, vix=vix.filter(scope.is_recent))
    spot, futures = map(scope.on_days, validate_triangulation(markets).values())
    main_tables = {"spot": spot, "futures": unpivot_futures(futures)}
    anomaly_tables = {
        f"anomaly_{name}": filter_flagged(rows) for name, rows in main_tables.items()
    }
    audit_tables = {
        f"deleted_{name}": rows
        for name, rows in build_audit_rows(spot, futures).items()
    }
    scope.store(warehouse, main_tables | anomaly_tables | audit_tables)


def _revalidate_quotes(
    warehouse: Warehouse, feed: Replacement, disturbed: DataFrame
) -> None:
    scope = _Rework.of([feed], disturbed)
    raw_quotes = stage(_renumber_in_file_order(scope.quotes(feed)).drop("source_file"))
    quotes = stage(scope.on_days(validate_and_number(raw_quotes)))
    renumbered = _offset_snapshot_numbers(quotes, warehouse, stage(scope.eves(feed)))
    scope.store(
        warehouse,
        {"options": renumbered, "anomaly_options": filter_flagged(renumbered)},
    )


def _renumber_in_file_order(rows: DataFrame) -> DataFrame:
    """Reassign ``seq`` per symbol in file order, preserving the original as ``stored_seq``."""
    rows = rows.withColumnRenamed("seq", "stored_seq")
    return Series.plan(rows, ["symbol"], _FILE_ORDER).with_position(rows, "seq")


def _offset_snapshot_numbers(
    quotes: DataFrame, warehouse: Warehouse, previous_days: DataFrame
) -> DataFrame:
    """Offset each symbol's snapshot IDs to continue from its last unaffected day's stored IDs."""
    dates = [day for (day,) in previous_days.select("trade_date").distinct().collect()]
    stored_quotes = warehouse["options"].read().filter(col("trade_date").isin(dates))
    stored_by_symbol = stored_quotes.join(
        previous_days, SYMBOL_DAY_KEYS, "left_semi"
    ).groupBy("symbol")
    first_ids = quotes.groupBy("symbol").agg(F.min("snapshot_id").alias("first"))
    offsets = first_ids.join(
        stored_by_symbol.agg(expr("max(snapshot_id) + 1 AS next")), "symbol", "left"
    )
    offsets = stage(offsets.selectExpr("symbol", "zeroifnull(next) - first AS shift"))
    return join_aggregate(quotes, offsets, ["symbol"]).withColumns(
        {"snapshot_id": expr("snapshot_id + shift"), "expiry_str": col("expiry")}
    )


def _find_first_out_of_order_days(rows: DataFrame) -> DataFrame:
    """Return the earliest trade date of each symbol whose ``seq`` is not monotonic across files."""
    symbol_window = Window.partitionBy("symbol")
    file_stats = rows.groupBy("symbol", "source_file").agg(
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
        F.min("trade_date").alias("day"),
    )
    return file_stats.select(
        "symbol",
        F.min("day").over(symbol_window).alias("trade_date"),
        (lag("last").over(symbol_window.orderBy("source_file")) > col("first")).alias(
            "overlaps"
        ),
    ).filter(col("overlaps"))


def _last_seq_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/received/_LAST_SEQ"


def _read_last_seq(warehouse: Warehouse) -> int:
    return int(read_text_file(warehouse.spark, _last_seq_path(warehouse)))
