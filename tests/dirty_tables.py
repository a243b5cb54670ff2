"""Fully synthetic market data with a high rate of every kind of data quality issue.

The trading sessions cover a DST gap in the test time zone, the regular market close and midnight.
"""

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.rows import Record, make_delivery_records, write_tables
from tickwarden.functions.prices import (
    MID_MONTH_OHLC,
    NEAR_MONTH_OHLC,
    PRICE_OHLC,
    CandleColumns,
)
from tickwarden.sources import schemas

SYMBOLS = ("AAA", "B&B ü+%41", "_C.D")
SESSIONS = {
    date(2026, 3, 6): ("10:00", "10:40"),
    date(2026, 3, 8): ("01:50", "02:25"),
    date(2026, 3, 9): ("15:05", "15:30"),
    date(2026, 3, 13): ("23:33", "23:59"),
}
EXPIRIES = (date(2026, 3, 9), date(2026, 3, 26))
STRIKES = (19_800, 19_900, 20_000, 20_100, 20_200)
API_NAMES = (
    "get_price",
    "get_signals",
    "get_features",
    "get_features_batch",
    "get_range",
)


class MarketDataGenerator:
    """Generates rows for all raw tables from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.levels = {}
        for symbol in SYMBOLS:
            level = 20_000.0
            for ts in self.minutes():
                level += self.random.gauss(0, 3) + self.rarely(0.08, 0, 70, -70)
                self.levels[symbol, ts] = level

    @staticmethod
    def minutes() -> Iterator[datetime]:
        """Yield each session's minutes, from two before the open to six after the close."""
        for day, hours in SESSIONS.items():
            start, end = (
                datetime.fromisoformat(f"{day} {time_str}") for time_str in hours
            )
            for minute in range(-2, (end - start).seconds // 60 + 7):
                yield start + timedelta(minutes=minute)

    def rarely(self, probability: float, default, *alternatives):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def time(self, ts: datetime) -> datetime | None:
        delayed_ts = (ts + timedelta(seconds=seconds) for seconds in (0.5, 20, 60))
        return self.rarely(0.04, ts, None, *delayed_ts)

    def candle(self, columns: CandleColumns, close: float) -> Record:
        close = close + self.rarely(0.12, 0, 130, -130, 500, -500, -close)
        close = round(close + (self.random.random() if close else 0), 3)
        half_range = self.rarely(0.1, 2.0, 0.0, -2.0, 300.0)
        prices = (close + half_range / 2, close + half_range, close - half_range, close)
        return {
            name: self.rarely(0.03, price, None, 0.0, -price or 0.0)
            for name, price in zip(columns, prices, strict=True)
        }

    def volume(self) -> int | None:
        return self.rarely(0.06, self.random.randint(1, 999), None, 0, 4_294_967_295)

    def volatility(self) -> float | None:
        return self.rarely(0.1, self.random.randint(10, 30) / 100, None, 0.0, 1.2, 9.0)

    def copies(self) -> range:
        return range(self.rarely(0.2, 1, 0, 0, 2, 2, 3))

    def spot(self) -> list[Record]:
        rows = [
            {
                **self.origin("spot", *bar_key),
                **self.candle(PRICE_OHLC, level),
                "volume": self.volume(),
            }
            for bar_key, level in self.levels.items()
            for _ in self.copies()
        ]
        spot_only = [{**row, "symbol": "SPOT_ONLY"} for row in rows[:3]]
        return self.arrive(
            [*rows, *spot_only, {**rows[0], "symbol": "TIMELESS", "ts": None}]
        )

    def futures(self) -> list[Record]:
        rows, stale_left = [], 0
        for (symbol, ts), level in self.levels.items():
            for _ in self.copies():
                near_month = self.candle(NEAR_MONTH_OHLC, self.forward(level, ts))
                stale_left = (
                    stale_left - 1 if stale_left else self.rarely(0.04, 0, 4, 5, 9)
                )
                if stale_left and rows:
                    near_month[NEAR_MONTH_OHLC.close] = rows[-1][NEAR_MONTH_OHLC.close]
                leg_fields = {
                    "near_month_expiry": self.rarely(
                        0.05, EXPIRIES[1], None, date(2026, 3, 8)
                    ),
                    "mid_month_expiry": self.rarely(
                        0.05, date(2026, 4, 30), None, EXPIRIES[1]
                    ),
                    "near_month_volume": self.volume(),
                    "mid_month_volume": self.volume(),
                    **self.candle(
                        MID_MONTH_OHLC, level * self.rarely(0.05, 1.01, 1.08)
                    ),
                }
                rows.append(
                    {**self.origin("futures", symbol, ts), **near_month, **leg_fields}
                )
        return self.arrive(rows)

    def options(self) -> list[Record]:
        rows = []
        contracts = [
            (e, k, side) for e in EXPIRIES for k in STRIKES for side in ("CE", "PE")
        ]
        for (symbol, ts), level in self.levels.items():
            if ts.minute % 5 or self.random.random() < 0.1:
                continue
            for expiry, strike, side in contracts:
                payoff = (self.forward(level, ts) - strike) * (
                    1 if side == "CE" else -1
                )
                rows.extend(
                    {
                        **self.origin("options", symbol, ts, f"_{expiry}"),
                        **self.candle(PRICE_OHLC, max(payoff, 0) + 60),
                        "expiry": expiry,
                        "strike": self.rarely(0.03, strike, None, 0, -strike),
                        "side": self.rarely(0.03, side, None, "ce", "PE ", "ＣＥ"),
                        "volume": self.volume(),
                        "oi": self.volume(),
                        "iv": self.volatility(),
                    }
                    for _ in self.copies()
                )
        return self.arrive(
            [*rows, *[{**row, "symbol": "OPTIONS_ONLY"} for row in rows[:9]]]
        )

    def vix(self) -> list[Record]:
        rows = [
            {
                "ts": self.time(ts),
                "vix_close": self.rarely(0.3, 15.0, None, 0.0, 9.5, 45.0),
            }
            for ts in self.minutes()
            for _ in self.copies()
        ]
        return self.arrive(rows)

    def flows(self) -> list[Record]:
        days = [*SESSIONS, *SESSIONS, None][1:]
        return self.arrive(
            [
                {"flow_date": day, "fii_net": self.volume(), "dii_net": -1.5}
                for day in days
            ]
        )

    def origin(self, feed: str, symbol: str, ts: datetime, suffix: str = "") -> Record:
        path = f"{feed}/{symbol}/{ts.date()}{suffix}.csv"
        return {"symbol": symbol, "source_file": path, "ts": self.time(ts)}

    @staticmethod
    def forward(spot_price: float, ts: datetime) -> float:
        time_to_expiry = datetime(2026, 3, 26, 15, 30) - ts
        return spot_price * math.exp(0.053 * time_to_expiry / timedelta(days=365))

    def arrive(self, rows: list[Record]) -> list[Record]:
        """Simulate duplicate and late arrivals, assign sequence numbers and shuffle the rows."""
        sent = [row for row in rows for _ in range(self.rarely(0.03, 1, 2))]
        arrival_times = [
            index + self.rarely(0.04, 0, 2.5, 9.5, 70.5) for index in range(len(sent))
        ]
        order = sorted(range(len(sent)), key=arrival_times.__getitem__)
        sequenced = [
            {**sent[index], "seq": 3 * rank - 100} for rank, index in enumerate(order)
        ]
        return self.random.sample(sequenced, len(sequenced))

    def requests(self) -> list[Record]:
        def make_request(request_id: int) -> Record:
            symbol, ts = self.random.choice(list(self.levels))
            api_name = self.random.choices(API_NAMES, (9, 9, 9, 9, 2))[0]
            offset_days = self.rarely(0.3, 0, 1, 3, 4, -3000)
            end_ts = self.time(
                ts + timedelta(days=self.random.choice((-1, 0, 3, 90_000)))
            )
            return {
                "request_id": request_id,
                "api_name": api_name,
                "batch_id": (
                    request_id % 3 if api_name == "get_features_batch" else None
                ),
                "symbol": self.rarely(0.1, symbol, None, "aaa", "AAA ", "TIMELESS"),
                "req_ts": self.time(ts + timedelta(days=offset_days)),
                "end_ts": end_ts if api_name == "get_range" else None,
            }

        return [make_request(request_id) for request_id in range(400)]

    def calls(self) -> list[Record]:
        rows = [
            {
                "call_id": call_id,
                "api_name": (
                    self.random.choice(API_NAMES[:3]) if call_id else "called_once"
                ),
                "started_at": ts,
                "n_timestamps": self.rarely(0.3, 1, None, 0, 40),
                "latency_ms": self.rarely(
                    0.1, round(self.random.lognormvariate(2, 1), 1), None
                ),
            }
            for call_id, (_, ts) in enumerate(self.levels)
        ]
        return rows + rows[::7]

    def reviews(self, spot_bars: list[Record]) -> list[Record]:
        return [
            {
                "review_id": review_id,
                "spot_seq": bar["seq"],
                "reviewed_at": datetime(2026, 4, self.random.randint(1, 2)),
                "is_bad": self.random.choice((True, False, False, None)),
            }
            for review_id, bar in enumerate(self.random.choices(spot_bars, k=200))
        ]

    def vendor_lines(self) -> list[Record]:
        """Generate new rows as CSV, with malformed lines, redeliveries and unexpected files."""
        files = defaultdict(list)
        feeds = [
            (self.spot(), schemas.SPOT_FIELDS, None),
            (self.futures(), schemas.FUTURES_FIELDS, None),
            (self.options(), schemas.OPTION_FIELDS, None),
            (self.vix(), schemas.VIX_FIELDS, "aux/vix.csv"),
            (self.flows(), schemas.FLOW_FIELDS, "aux/flows.csv"),
        ]
        for rows, fields, path in feeds:
            for row in sorted(rows, key=lambda row: row["seq"]):
                cells = ["" if row[name] is None else str(row[name]) for name in fields]
                if path or "/2026-03-13" not in row["source_file"]:
                    files[path or row["source_file"]].append(self.corrupt(cells))

        spot_lines = files["spot/AAA/2026-03-06.csv"]
        option_lines = files["options/AAA/2026-03-06_2026-03-09.csv"]
        files["spot/AAA/2026-03-09.csv"] = []
        for path in (
            "spot/NEW/any name.csv",
            "spot/AAA/x.csv.tmp",
            "spot/AAA/old/x.csv",
            "x.csv",
        ):
            files[path] = spot_lines[:8]
        for name in ("2026-03-06", "2026-03-06_2026-02-30", "2026-13-06_2026-03-26"):
            files[f"options/AAA/{name}.csv"] = option_lines[:4]
        files["options/AAA/2026-03-07_2026-03-09.csv"] = [
            f"{line}1" for line in option_lines[:30]
        ]

        records = []
        for path, lines in files.items():
            old_versions = self.rarely(
                0.5, [], [lines], [lines[::-1]], [lines[:3] * 2, lines[1:]]
            )
            for day, version in enumerate([*old_versions, lines]):
                records += make_delivery_records(path, version, day)
        return self.random.sample(records, len(records))

    def corrupt(self, cells: list[str]) -> str:
        index = self.random.randrange(len(cells))
        bad_values = (
            "NaN",
            "n/a",
            "−5",
            "1e3",
            "+1",
            " 1",
            "1.",
            ".5",
            "٣",
            "1" * 19,
            "",
            '"1"',
            "1.0",
        )
        cells[index] = self.rarely(0.06, cells[index], *bad_values)
        bad_ts = (
            "2026-02-30 10:00:00",
            "2026-03-06 24:00:00",
            "06-03-2026 10:00:00",
            "2026-03-06",
        )
        cells[0] = self.rarely(0.02, cells[0], *bad_ts, f"\ufeff{cells[0]}")
        line = ",".join(cells)
        return self.rarely(
            0.1, line, f"{line}\r", f"{line}\r\r", f"{line},", line[:25], "", "\r"
        )


def calendar() -> list[Record]:
    """Build the trading calendar, including a holiday with hours and days with invalid hours."""
    days = [
        *[(day, True, *hours) for day, hours in SESSIONS.items()],
        (date(2026, 3, 7), False, "09:15", "15:30"),
        (date(2026, 3, 10), True, "09:15", None),
        (date(2026, 3, 11), True, "10:30", "10:00"),
        (date(2026, 3, 12), True, "09:58", "11:01"),
        (date(2026, 4, 1), True, "09:15", "15:30"),
    ]
    return [
        dict(zip(schemas.RAW_TABLE_SCHEMAS["trading_calendar"], day, strict=True))
        for day in days
    ]


def write_dirty_tables(output_dir: Path, seed: int) -> str:
    """Write all raw tables to ``output_dir`` and return its path."""
    generator = MarketDataGenerator(seed)
    spot_bars = generator.spot()
    return write_tables(
        output_dir,
        spot_bars=spot_bars,
        futures_bars=generator.futures(),
        option_quotes=generator.options(),
        vol_index=generator.vix(),
        investor_flows=generator.flows(),
        trading_calendar=calendar(),
        vendor_lines=generator.vendor_lines(),
        access_requests=generator.requests(),
        call_log=generator.calls(),
        tick_reviews=generator.reviews(spot_bars),
    )
