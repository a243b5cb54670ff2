"""Preparation of option quotes for storage: anomaly codes and snapshot IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, struct

from tickwarden.functions.clock import floor_to_minutes
from tickwarden.operators.chain import CONTRACT_KEYS
from tickwarden.operators.crowding import Census
from tickwarden.operators.frames import with_trade_date
from tickwarden.operators.ordering import ARRIVAL_ORDER, Ordering
from tickwarden.operators.quarantine import QUOTE_RULES, filter_valid_rows
from tickwarden.operators.series import Series
from tickwarden.operators.sifting import split_by_keys
from tickwarden.operators.validation import flag_options
from tickwarden.storage.scratch import stage

SNAPSHOT_ORDER = Ordering(
    ("trade_date", "expiry", "ts"),
    lambda _: [col("trade_date"), struct("expiry", floor_to_minutes(col("ts")))],
)


def validate_and_number(quotes: DataFrame, census: Census | None = None) -> DataFrame:
    """Validate quotes as ``validate_options`` does and add a ``snapshot_id``.

    The ID is the zero-based dense rank of (trade_date, expiry, ts) within each symbol.
    """
    quotes = with_trade_date(filter_valid_rows(quotes, QUOTE_RULES))
    census = census or Census.take(quotes)
    if census.fits(["symbol"]):
        return _process_by_symbol(quotes)
    skewed_symbols = stage(
        quotes.groupBy("symbol").count().filter(col("count") > census.limit)
    )
    skewed_quotes, other_quotes = split_by_keys(quotes, skewed_symbols, ["symbol"])
    return _process_by_contract(skewed_quotes, census).unionByName(
        _process_by_symbol(other_quotes)
    )


def _process_by_symbol(quotes: DataFrame) -> DataFrame:
    """Validate and assign snapshot IDs in one shuffle, for symbols that fit in a single task."""
    validated = flag_options(
        quotes.repartition("symbol"), Series.uncut(CONTRACT_KEYS, ARRIVAL_ORDER)
    )
    window = Window.partitionBy("symbol").orderBy(*SNAPSHOT_ORDER.columns)
    return validated.withColumn(
        "snapshot_id", dense_rank().over(window).cast("bigint") - 1
    )


def _process_by_contract(quotes: DataFrame, census: Census) -> DataFrame:
    """Validate skewed symbols per contract, then join IDs computed on their distinct snapshots."""
    validated = flag_options(
        quotes, Series.plan(quotes, CONTRACT_KEYS, ARRIVAL_ORDER, census)
    )
    snapshots = stage(quotes.select("symbol", *SNAPSHOT_ORDER.columns).distinct())
    series = Series.plan(snapshots, ["symbol"], SNAPSHOT_ORDER)
    return validated.join(
        series.with_position(snapshots, "snapshot_id"), snapshots.columns
    )
