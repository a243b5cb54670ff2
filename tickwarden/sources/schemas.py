"""Column names and Spark data types of the raw tables."""

from collections.abc import Mapping

from tickwarden.functions.prices import MID_MONTH_OHLC, NEAR_MONTH_OHLC, PRICE_OHLC

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


# Vendor fields, in the order they appear in the source files.
SPOT_FIELDS = {
    "ts": "timestamp_ntz",
    **dict.fromkeys(PRICE_OHLC, "double"),
    "volume": "bigint",
}
FUTURES_FIELDS = {
    "ts": "timestamp_ntz",
    "near_month_expiry": "date",
    **dict.fromkeys(NEAR_MONTH_OHLC, "double"),
    "near_month_volume": "bigint",
    "mid_month_expiry": "date",
    **dict.fromkeys(MID_MONTH_OHLC, "double"),
    "mid_month_volume": "bigint",
}
OPTION_FIELDS = {
    "ts": "timestamp_ntz",
    "strike": "bigint",
    "side": "string",
    **dict.fromkeys(PRICE_OHLC, "double"),
    "volume": "bigint",
    "oi": "bigint",
    "iv": "double",
}
VIX_FIELDS = {"ts": "timestamp_ntz", "vix_close": "double"}
FLOW_FIELDS = {"flow_date": "date", "fii_net": "double", "dii_net": "double"}

# Columns added during ingestion. ``seq`` is unique within a table and records arrival order.
PROVENANCE_FIELDS = {"seq": "bigint", "symbol": "string", "source_file": "string"}

SPOT_BARS_SCHEMA = {**PROVENANCE_FIELDS, **SPOT_FIELDS}
FUTURES_BARS_SCHEMA = {**PROVENANCE_FIELDS, **FUTURES_FIELDS}
OPTION_QUOTES_SCHEMA = {**PROVENANCE_FIELDS, "expiry": "date", **OPTION_FIELDS}
VOL_INDEX_SCHEMA = {"seq": "bigint", **VIX_FIELDS}
INVESTOR_FLOWS_SCHEMA = {"seq": "bigint", **FLOW_FIELDS}

RAW_TABLE_SCHEMAS: Mapping[str, Schema] = {
    "spot_bars": SPOT_BARS_SCHEMA,
    "futures_bars": FUTURES_BARS_SCHEMA,
    "option_quotes": OPTION_QUOTES_SCHEMA,
    "vol_index": VOL_INDEX_SCHEMA,
    "investor_flows": INVESTOR_FLOWS_SCHEMA,
    "trading_calendar": {
        "cal_date": "date",
        "is_trading_day": "boolean",
        "session_start": "string",
        "session_end": "string",
    },
    "vendor_lines": {
        "file_path": "string",
        "delivered_at": "timestamp_ntz",
        "line_no": "bigint",
        "line_text": "string",
    },
    "access_requests": {
        "request_id": "bigint",
        "api_name": "string",
        "batch_id": "bigint",
        "symbol": "string",
        "req_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
    },
    "call_log": {
        "call_id": "bigint",
        "api_name": "string",
        "started_at": "timestamp_ntz",
        "n_timestamps": "bigint",
        "latency_ms": "double",
    },
    "tick_reviews": {
        "review_id": "bigint",
        "spot_seq": "bigint",
        "reviewed_at": "timestamp_ntz",
        "is_bad": "boolean",
    },
}
