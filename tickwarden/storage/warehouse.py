"""Warehouse table definitions, SQL views and build state tracking."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickwarden.functions.prices import PRICE_OHLC
from tickwarden.sources import schemas
from tickwarden.storage import files
from tickwarden.storage.scratch import new_scratch_path
from tickwarden.storage.table import TableSpec, Table

_BASE_FIELDS = {"seq": "bigint", "symbol": "string", "ts": "timestamp_ntz"}
_OHLCV_FIELDS = {**dict.fromkeys(PRICE_OHLC, "float"), "volume": "bigint"}
_DERIVED_FIELDS = {"anomaly_code": "int", "trade_date": "date"}
_BAR_SORT_COLUMNS = ("symbol", "ts", "seq")

# Partition by date so that cross-sectional queries open few files. The main tables are sorted by
# symbol across each day's files, so single-symbol reads can skip data using Parquet statistics.
SPOT = TableSpec(
    {**_BASE_FIELDS, **_OHLCV_FIELDS, **_DERIVED_FIELDS},
    ("trade_date",),
    _BAR_SORT_COLUMNS,
)
FUTURES = TableSpec(
    {
        "seq": "bigint",
        "contract_type": "string",
        **_BASE_FIELDS,
        "expiry": "date",
        **_OHLCV_FIELDS,
        **_DERIVED_FIELDS,
    },
    ("contract_type", "trade_date"),
    _BAR_SORT_COLUMNS,
)
OPTIONS = TableSpec(
    {
        **_BASE_FIELDS,
        "strike": "bigint",
        "side": "string",
        **_OHLCV_FIELDS,
        "oi": "bigint",
        "iv": "float",
        "expiry": "date",
        "anomaly_code": "int",
        "snapshot_id": "bigint",
        "trade_date": "date",
        "expiry_str": "string",
    },
    ("trade_date", "expiry_str"),
    ("symbol", "side", "ts", "strike", "seq"),
)
VIX = TableSpec(
    {
        "seq": "bigint",
        "trade_date": "date",
        "ts": "timestamp_ntz",
        "vix_close": "float",
    },
    ("trade_date",),
    ("ts", "seq"),
)
FLOWS = TableSpec(
    {"seq": "bigint", "trade_date": "date", "fii_net": "float", "dii_net": "float"},
    order=("trade_date", "seq"),
)

_AUDIT_FIELDS = {
    "leg": "string",
    "seq": "bigint",
    "deleted_reason": "string",
    **_BASE_FIELDS,
    "expiry": "date",
    **_OHLCV_FIELDS,
    **_DERIVED_FIELDS,
}
SPOT_AUDIT = TableSpec(_AUDIT_FIELDS, ("trade_date",), _BAR_SORT_COLUMNS)
FUTURES_AUDIT = TableSpec(_AUDIT_FIELDS, ("leg", "trade_date"), _BAR_SORT_COLUMNS)
ANOMALY_REPORT = TableSpec(
    {
        "source_table": "string",
        "seq": "bigint",
        "anomaly_bit": "int",
        **_BASE_FIELDS,
        "anomaly_type": "string",
        "anomaly_code": "int",
    },
    order=("source_table", *_BAR_SORT_COLUMNS, "anomaly_bit"),
)
MANIFEST = TableSpec(
    {
        "file_path": "string",
        "file_name": "string",
        "sha256": "string",
        "n_bytes": "bigint",
    },
    order=("file_path",),
)
REJECTED_LINES = TableSpec(
    {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        "reason": "string",
    },
    order=("file_path", "line_no"),
)
JOB_RUNS = TableSpec(
    {
        "job": "string",
        "finished_at": "timestamp",
        "elapsed_seconds": "double",
        "source_table": "string",
        "n_rows": "bigint",
        "n_flagged": "bigint",
        "n_faults": "bigint",
        "n_repaired": "bigint",
        "run_id": "string",
    },
    ("run_id",),
)


def build_quarantine_spec(raw_schema: schemas.Schema) -> TableSpec:
    """Build the table spec for rejected rows: the unchanged raw columns plus a ``reason``."""
    return TableSpec({**raw_schema, "reason": "string"}, order=("seq",))


def _build_received_spec(raw_schema: schemas.Schema) -> TableSpec:
    return TableSpec({**raw_schema, "trade_date": "date"}, ("trade_date",), ("seq",))


# Table name -> (path relative to the warehouse root, table spec).
TABLES: Mapping[str, tuple[str, TableSpec]] = {
    "spot": ("spot", replace(SPOT, ranged=True)),
    "futures": ("futures", replace(FUTURES, ranged=True)),
    "options": ("options", replace(OPTIONS, ranged=True)),
    "vix": ("vix", VIX),
    "fii_dii": ("fii_dii", FLOWS),
    "anomaly_spot": ("anomalies/spot", SPOT),
    "anomaly_futures": ("anomalies/futures", FUTURES),
    "anomaly_options": ("anomalies/options", OPTIONS),
    "anomaly_report": ("anomalies/report", ANOMALY_REPORT),
    "deleted_spot": ("replaced_values/spot", SPOT_AUDIT),
    "deleted_futures": ("replaced_values/futures", FUTURES_AUDIT),
    "quarantine_spot": (
        "quarantine/spot",
        build_quarantine_spec(schemas.SPOT_BARS_SCHEMA),
    ),
    "quarantine_futures": (
        "quarantine/futures",
        build_quarantine_spec(schemas.FUTURES_BARS_SCHEMA),
    ),
    "quarantine_options": (
        "quarantine/options",
        build_quarantine_spec(schemas.OPTION_QUOTES_SCHEMA),
    ),
    "quarantine_vix": (
        "quarantine/vix",
        build_quarantine_spec(schemas.VOL_INDEX_SCHEMA),
    ),
    "quarantine_fii_dii": (
        "quarantine/fii_dii",
        build_quarantine_spec(schemas.INVESTOR_FLOWS_SCHEMA),
    ),
    "quarantine_lines": ("quarantine/lines", REJECTED_LINES),
    "received_spot": ("received/spot", _build_received_spec(schemas.SPOT_BARS_SCHEMA)),
    "received_futures": (
        "received/futures",
        _build_received_spec(schemas.FUTURES_BARS_SCHEMA),
    ),
    "received_options": (
        "received/options",
        _build_received_spec(schemas.OPTION_QUOTES_SCHEMA),
    ),
    "received_vix": ("received/vix", _build_received_spec(schemas.VOL_INDEX_SCHEMA)),
    "manifest": ("metadata/manifest", MANIFEST),
    "runs": ("metadata/runs", JOB_RUNS),
}
MAIN_TABLES = ("spot", "futures", "options", "vix", "fii_dii")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``v_<name>`` and return it."""
    df.createOrReplaceTempView(f"v_{name}")
    return df


class WarehouseNotReady(RuntimeError):
    """Raised when the warehouse does not exist or its last build has not finished."""


@dataclass(frozen=True)
class Warehouse:
    """A root directory containing the tables defined in ``TABLES``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at ``root``, which defaults to a new scratch path."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        relative_path, layout = TABLES[name]
        return Table(self.spark, f"{self.root}/{relative_path}", layout)

    def clear(self, *names: str) -> None:
        """Truncate the named tables, skipping any that do not exist."""
        for table in map(self.__getitem__, names):
            if table.exists():
                table.overwrite(table.empty())

    def state(self) -> str | None:
        """Return ``building``, ``complete``, ``refreshing`` or ``refreshable``; None if unbuilt."""
        return files.read_text_file(self.spark, self._state_path)

    def open_views(self) -> dict[str, DataFrame]:
        """Register and return the views of the main tables, provided the last build finished."""
        state = self.state()
        if state is None:
            raise WarehouseNotReady(
                f"There is no warehouse at {self.root}. Build it first."
            )
        if state not in ("complete", "refreshable"):
            raise WarehouseNotReady(
                f"The last build of {self.root} did not finish. Run it again."
            )
        for name in MAIN_TABLES:
            register_view(name, self[name].read())
        return {name: self.spark.table(f"v_{name}") for name in MAIN_TABLES}

    @contextmanager
    def building(
        self, in_progress_state: str = "building", then: str = "complete"
    ) -> Iterator[None]:
        """Mark the warehouse unavailable to readers, setting its state to ``then`` on success."""
        files.write_text_file(self.spark, self._state_path, in_progress_state)
        yield
        files.write_text_file(self.spark, self._state_path, then)

    @property
    def _state_path(self) -> str:
        return f"{self.root}/_STATE"
