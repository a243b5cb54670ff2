"""Streaming validation and five-minute resampling of spot bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, max_by

from tickwarden.concurrency import run_concurrently
from tickwarden.functions.anomaly import Anomaly, has_anomaly
from tickwarden.functions.clock import date_of
from tickwarden.operators import resample
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    SYMBOL_DAY_KEYS,
    with_trade_date,
    join_aggregate,
    top_n_per_key,
    union_all,
)
from tickwarden.operators.quarantine import TIME_RULES, filter_rejected_rows
from tickwarden.operators.validation import (
    REPAIR_ROWS_AFTER,
    REPAIR_ROWS_BEFORE,
    add_anomaly_bits,
    validate_spot,
)
from tickwarden.sources.schemas import SPOT_BARS_SCHEMA, SPOT_FIELDS
from tickwarden.storage.scratch import stage
from tickwarden.storage.table import TableSpec
from tickwarden.storage.warehouse import build_quarantine_spec
from tickwarden.streaming.job import StreamJob, build_pruning_filters
from tickwarden.streaming.replay import replay

_BAR_FIELDS = {"seq": "bigint", "symbol": "string", **SPOT_FIELDS}
_TAIL_ROWS = REPAIR_ROWS_BEFORE + REPAIR_ROWS_AFTER

LIVE_SPOT = TableSpec(
    {
        **_BAR_FIELDS,
        "anomaly_code": "int",
        "last_batch": "bigint",
        "trade_date": "date",
    },
    ("trade_date",),
    ("symbol", "ts", "seq"),
)
# The latest raw bars per symbol; ``age`` 1 is the most recent.
SPOT_TAILS = TableSpec({**_BAR_FIELDS, "age": "int"})
LIVE_BARS = TableSpec(
    {**resample.PARTIAL_BAR_SCHEMA, "last_batch": "bigint", "trade_date": "date"},
    ("trade_date",),
    ("symbol", "bar_end"),
)


class SpotValidation(StreamJob):
    """Incrementally maintains a table that matches batch validation of all bars received so far.

    Each symbol's bars must arrive in ``seq`` order. Each micro-batch is validated with only the
    history the rules need: each symbol's last few raw bars, and the last stored bar of every day
    that the batch revisits. The symbol's previous latest bar is revalidated once it has a
    successor, and any stored bar is flagged as a duplicate when its timestamp appears again.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.validated = self.table("spot", LIVE_SPOT, ["seq"], version=["last_batch"])
        self.tails = self.log("tails", SPOT_TAILS)
        self.quarantine = self.log(
            "quarantine", build_quarantine_spec(SPOT_BARS_SCHEMA)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = with_trade_date(batch_df.select(*_BAR_FIELDS)).withColumn(
            "age", lit(0)
        )
        tails = with_trade_date(self.tails.read_batch(batch_id - 1))
        active_tails = tails.join(
            incoming.select("symbol").distinct(), "symbol", "left_semi"
        )
        bars = union_all([tails, incoming])
        new_tails = top_n_per_key(bars, ["symbol"], [desc("seq")], _TAIL_ROWS, "age")
        run_concurrently(
            self.spark,
            lambda: self._upsert(stage(union_all([active_tails, incoming])), batch_id),
            lambda: self.tails.append(new_tails, batch_id),
            lambda: self.quarantine.append(
                filter_rejected_rows(batch_df, TIME_RULES), batch_id
            ),
        )

    def _upsert(self, recent_bars: DataFrame, batch_id: int) -> None:
        """Validate and upsert the new bars and each symbol's previous latest bar.

        Older rows in ``recent_bars`` only provide lookback context for validation.
        """
        is_pending = col("age") <= REPAIR_ROWS_AFTER
        pending = recent_bars.filter(is_pending)
        lookback = recent_bars.filter(~is_pending)

        def read_history(
            partitions: list[str], condition: Column | str = "true"
        ) -> DataFrame:
            stored = self.validated.read_folders(partitions, condition)
            return stored.join(pending, "seq", "left_anti")

        days_without_lookback = (
            pending.select(*SYMBOL_DAY_KEYS)
            .distinct()
            .join(lookback, SYMBOL_DAY_KEYS, "left_anti")
        )
        last_bar_per_day = (
            read_history(LIVE_SPOT.folders_of(days_without_lookback))
            .join(days_without_lookback, SYMBOL_DAY_KEYS, "left_semi")
            .groupBy(*SYMBOL_DAY_KEYS)
            .agg(F.max("seq").alias("seq"), max_by("ts", "seq").alias("ts"))
        )
        bars = stage(union_all([recent_bars, last_bar_per_day]))
        validated_bars = (
            validate_spot(bars)
            .filter(is_pending)
            .select(*_BAR_FIELDS, "anomaly_code", "trade_date")
        )

        date_partitions, in_time_range = build_pruning_filters(pending, "ts")
        history = read_history(date_partitions, in_time_range)
        duplicate_keys = (
            union_all([history, pending])
            .groupBy(*SYMBOL_TS_KEYS)
            .count()
            .filter("count > 1")
        )
        unflagged = history.filter(~has_anomaly(Anomaly.DUPLICATE_TIME))
        changed = union_all(
            [
                unflagged.join(duplicate_keys, SYMBOL_TS_KEYS, "left_semi"),
                validated_bars,
            ]
        )
        with_counts = join_aggregate(changed, duplicate_keys, SYMBOL_TS_KEYS, "left")
        updates = add_anomaly_bits(
            with_counts, {Anomaly.DUPLICATE_TIME: isnotnull("count")}
        )
        self.validated.upsert(
            updates.withColumn("last_batch", lit(batch_id)), date_partitions
        )

    def result(self) -> DataFrame:
        return self.validated.read().drop("last_batch", "trade_date")


class LiveResample(StreamJob):
    """Merges each micro-batch into stored partial bars, so late rows always update their bar.

    Each bar records the last batch ID merged into it, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        super().__init__(spark, root)
        self.bars = self.table(
            "bars", LIVE_BARS, ["symbol", "bar_end"], version=["last_batch"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_cols = {"last_batch": lit(batch_id), "trade_date": date_of("bar_end")}
        incoming = resample.to_partial_bars(batch_df).withColumns(metadata_cols)
        date_partitions, in_time_range = build_pruning_filters(incoming, "bar_end")
        stored = self.bars.read_folders(date_partitions, in_time_range)
        up_to_date = stored.filter(col("last_batch") >= batch_id)
        unprocessed = incoming.join(up_to_date, ["symbol", "bar_end"], "left_anti")
        partial_bars = union_all([stored, unprocessed.withColumn("is_new", lit(True))])
        merged = resample.merge_partial_bars(
            partial_bars, F.max("is_new").alias("is_new")
        )
        self.bars.upsert(
            merged.filter("is_new").withColumns(metadata_cols), date_partitions
        )

    def result(self) -> DataFrame:
        return resample.finalize_bars(self.bars.read())


def stream_validate_spot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and repair spot bars as a stream. The final result matches batch validation."""
    return replay(SpotValidation(spark, out_dir), data_dir, "spot_bars")


def stream_resample_5min(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally resample the stream of one-minute spot bars to five-minute bars."""
    return replay(LiveResample(spark, out_dir), data_dir, "spot_bars")
