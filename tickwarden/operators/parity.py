"""Cross-market price level checks: find the market that violates cost of carry and put-call parity.

A finding needs one combination of a spot bar, a futures bar, a volatility reading and an option
pair at the same timestamp, so duplicate keys cause join fan-out. Two properties limit it:

* Spot and futures agree at nearly every minute, and those minutes need no option chain lookup.
* For fixed reference prices, the prices that pass the check form one interval. Among the target
  market's duplicates, only the lowest and highest prices need to be checked.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, min_by, struct

from tickwarden.functions.parity import DEFAULT_PARITY_MODEL, ParityModel
from tickwarden.operators import chain
from tickwarden.operators.frames import SYMBOL_TS_KEYS, join_aggregate, union_with_label
from tickwarden.operators.ordering import order_by_sequence
from tickwarden.operators.quantiles import approx_weighted_quantiles
from tickwarden.operators.series import Series
from tickwarden.operators.sifting import prefilter_by_keys
from tickwarden.operators.witnesses import confirm_candidates
from tickwarden.sources.tables import Markets
from tickwarden.storage.scratch import stage

BAR_MARKETS = ("spot", "futures")
BAR_SEQ_COLUMNS = ["spot_seq", "futures_seq", "vix_seq"]
COMBINATION_KEYS = [
    "call_seq",
    "put_seq",
    *BAR_SEQ_COLUMNS,
    *SYMBOL_TS_KEYS,
    "expiry",
    "strike",
]

_FUTURES_TS_KEYS = [*SYMBOL_TS_KEYS, "near_month_expiry"]

# Takes bars, the keys that identify duplicates, and the price column; returns the bars to check.
CandidateSelector = Callable[[DataFrame, Sequence[str], str], DataFrame]


def join_all_feeds(
    markets: Markets, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Join the four feeds on symbol and timestamp, for outputs that list every combination."""
    spot, futures, vix = _prepare_bar_inputs(markets)
    pairs = chain.pair_calls_puts(markets.options, model.match_expiry)
    return _join_futures_and_vix(pairs.join(spot, SYMBOL_TS_KEYS), futures, vix, model)


def compute_parity_errors(
    markets: Markets, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Compute the three signed errors and two tolerance limits for every combination."""
    return join_all_feeds(markets, model).select(
        *COMBINATION_KEYS,
        "t_years",
        model.spot_futures_error().alias("e_sf"),
        model.futures_options_error().alias("e_fo"),
        model.spot_options_error().alias("e_so"),
        model.carry_limit().alias("limit_sf"),
        model.option_limit().alias("limit_opt"),
    )


def find_outlier_minutes(
    markets: Markets,
    model: ParityModel = DEFAULT_PARITY_MODEL,
    target_markets: Collection[str] = BAR_MARKETS,
) -> DataFrame:
    """Return market, symbol and timestamp where only spot or only futures is the outlier."""
    candidates = (
        _find_outlier_candidates(markets, model, target_markets, _select_price_extremes)
        .drop(*BAR_SEQ_COLUMNS)
        .distinct()
    )
    return (
        confirm_candidates(candidates, markets.options, model)
        .select("market", *SYMBOL_TS_KEYS)
        .distinct()
    )


def find_isolated_bars(
    markets: Markets, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Return each outlier minute with the prices of its earliest-arriving failing combination."""
    candidates = _deduplicate_earliest(
        _find_outlier_candidates(markets, model, BAR_MARKETS, _select_running_extremes),
        BAR_SEQ_COLUMNS,
    )
    error = model.spot_futures_error().alias("e_sf")
    evidence = struct("spot_close", "near_close", "vix_close", error)
    return (
        confirm_candidates(candidates, markets.options, model)
        .groupBy("market", *SYMBOL_TS_KEYS)
        .agg(min_by(evidence, struct(*BAR_SEQ_COLUMNS)).alias("evidence"))
        .select("market", *SYMBOL_TS_KEYS, "evidence.*")
    )


def isolated_options(
    markets: Markets, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Return combinations whose call-put pair is an outlier while spot and futures agree closely.

    The full join only covers strikes whose min/max prices are far from the min/max futures prices.
    """
    _, futures, vix = _prepare_bar_inputs(markets)
    extremes = _join_futures_and_vix(
        chain.compute_synthetic_extremes(markets.options, model.match_expiry),
        _select_price_extremes(futures, _FUTURES_TS_KEYS, "near_close"),
        stage(_deduplicate_earliest(vix, ["vix_seq"])),
        model,
    )
    pair_keys = chain.get_pair_join_keys(model.match_expiry)
    candidates = stage(
        extremes.filter(model.options_far_from_futures()).select(*pair_keys)
    )
    quotes = prefilter_by_keys(markets.options, candidates, pair_keys).join(
        candidates, pair_keys, "left_semi"
    )
    bars = [
        prefilter_by_keys(df, candidates, SYMBOL_TS_KEYS)
        for df in (markets.spot, markets.futures)
    ]
    error = model.futures_options_error().alias("e_fo")
    return (
        join_all_feeds(Markets(*bars, quotes, markets.vix), model)
        .filter(model.carry_tight())
        .filter(model.options_far_from_spot() & model.options_far_from_futures())
        .select(*COMBINATION_KEYS, "close_ce", "close_pe", "vix_close", error)
    )


def compute_parity_error_quantiles(
    futures: DataFrame, quotes: DataFrame, model: ParityModel = DEFAULT_PARITY_MODEL
) -> DataFrame:
    """Compute parity error quantiles per symbol for options that expire with the futures.

    Duplicates are counted as weights to avoid join fan-out. The rank error is below 0.001.
    """
    near_month = futures.selectExpr(
        *SYMBOL_TS_KEYS, "near_month_expiry AS expiry", "near_month_close AS near_close"
    )
    closes = (
        near_month.groupBy(*near_month.columns)
        .count()
        .withColumns(model.time_terms("expiry"))
    )
    errors = (
        chain.compute_distinct_synthetics(quotes)
        .join(closes, [*SYMBOL_TS_KEYS, "expiry"])
        .withColumn("value", F.abs(model.futures_options_error()))
        .selectExpr("symbol", "value", "n_pairs * count AS weight")
        .filter("value IS NOT NULL")
    )
    return approx_weighted_quantiles(
        errors, ["symbol"], {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def _prepare_bar_inputs(markets: Markets) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Project spot, futures and volatility to the column names the model expects."""
    return (
        markets.spot.selectExpr(
            "seq AS spot_seq", *SYMBOL_TS_KEYS, "close_px AS spot_close"
        ),
        markets.futures.selectExpr(
            "seq AS futures_seq", *_FUTURES_TS_KEYS, "near_month_close AS near_close"
        ),
        markets.vix.selectExpr("seq AS vix_seq", "ts", "vix_close"),
    )


def _join_futures_and_vix(
    df: DataFrame, futures: DataFrame, vix: DataFrame, model: ParityModel
) -> DataFrame:
    futures_with_terms = futures.withColumns(model.time_terms("near_month_expiry"))
    return join_aggregate(df, futures_with_terms, SYMBOL_TS_KEYS).join(vix, "ts")


def _find_outlier_candidates(
    markets: Markets,
    model: ParityModel,
    target_markets: Collection[str],
    selector: CandidateSelector,
) -> DataFrame:
    """Join each target market's selected bars to the other market and keep carry violations."""
    spot, futures, vix = _prepare_bar_inputs(markets)
    vix = stage(_deduplicate_earliest(vix, ["vix_seq"]))
    violations = stage(_find_carry_violation_minutes(spot, futures, vix, model))
    spot, futures = (
        prefilter_by_keys(bars, violations, SYMBOL_TS_KEYS) for bars in (spot, futures)
    )

    def build_candidates(market: str) -> DataFrame:
        if market == "spot":
            return _join_futures_and_vix(
                selector(spot, SYMBOL_TS_KEYS, "spot_close"), futures, vix, model
            )
        return _join_futures_and_vix(
            spot, selector(futures, _FUTURES_TS_KEYS, "near_close"), vix, model
        )

    candidates = union_with_label(
        "market", {market: build_candidates(market) for market in target_markets}
    )
    return candidates.filter(model.carry_broken()).drop("near_month_expiry", "t_years")


def _find_carry_violation_minutes(
    spot: DataFrame, futures: DataFrame, vix: DataFrame, model: ParityModel
) -> DataFrame:
    """Find minutes where any bar pair violates cost of carry. Checking min/max prices suffices."""
    extremes = _select_price_extremes(spot, SYMBOL_TS_KEYS, "spot_close").join(
        _select_price_extremes(futures, _FUTURES_TS_KEYS, "near_close"), SYMBOL_TS_KEYS
    )
    model_inputs = extremes.withColumns(model.time_terms("near_month_expiry")).join(
        vix, "ts"
    )
    return model_inputs.filter(model.carry_broken()).select(*SYMBOL_TS_KEYS).distinct()


def _select_price_extremes(
    bars: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    """Return the minimum and maximum price for each key."""
    extremes = array_distinct(array(F.min(price), F.max(price)))
    return (
        bars.groupBy(*keys).agg(extremes.alias(price)).withColumn(price, explode(price))
    )


def _select_running_extremes(
    bars: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    """Keep bars that set a new min or max on arrival, as the first outside any interval must."""
    arrival_order = order_by_sequence(*set(BAR_SEQ_COLUMNS).intersection(bars.columns))
    non_null_bars = bars.dropna()
    series = Series.plan(non_null_bars, keys, arrival_order)
    with_running_max = series.settle(
        series.with_max_before(non_null_bars, "top", col(price))
    )
    return (
        series.with_max_before(with_running_max, "depth", -col(price))
        .filter(f"top IS NULL OR {price} > top OR {price} < -depth")
        .drop("top", "depth")
    )


def _deduplicate_earliest(df: DataFrame, seq_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows that differ only in ``seq_cols``, keeping the minimum of each of those."""
    value_cols = [column for column in df.columns if column not in seq_cols]
    return df.groupBy(*value_cols).agg(
        *[F.min(seq_col).alias(seq_col) for seq_col in seq_cols]
    )
