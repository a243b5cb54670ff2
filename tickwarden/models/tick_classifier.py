"""A classifier that distinguishes vendor errors in spot closes from real price moves.

The fixed rules miss bad ticks under one percent and wrongly repair real jumps above it. This model
learns the difference from bars labelled by analysts.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    lag,
    lead,
    least,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from tickwarden.functions.clock import seconds_between
from tickwarden.functions.prices import NEAR_MONTH_OHLC, PRICE_OHLC, simple_return
from tickwarden.operators.frames import (
    SYMBOL_TS_KEYS,
    join_aggregate,
    deduplicate_latest,
    drop_null_timestamps,
)
from tickwarden.operators.labels import get_latest_labels
from tickwarden.operators.ordering import TIME_ORDER
from tickwarden.operators.series import Series

FEATURES = [
    "from_previous",
    "from_next",
    "reversal",
    "from_past_level",
    "from_future_level",
    "from_both_levels",
    "from_past_ratio",
    "from_future_ratio",
    "from_both_ratios",
    "from_open",
    "from_next_open",
    "bar_range",
    "outside_range",
    "seconds_to_neighbour",
]
# Sentinel for a feature that cannot be computed. Valid feature values are non-negative.
MISSING_FEATURE_VALUE = -1.0

_NEIGHBOURS = 5
_TRAINING_ROWS_PER_TASK = 20_000


def build_tick_features(spot: DataFrame, futures: DataFrame) -> DataFrame:
    """Compute each timestamped spot bar's relative deviations from its neighbours and the futures.

    A real move persists and appears in the futures; a bad tick deviates from both the local price
    level and the usual spot-to-futures ratio. Levels are medians, so short error runs stand out.
    """
    open_px, high, low, close = map(col, PRICE_OHLC)

    def abs_return(value: Column, reference: Column) -> Column:
        return F.abs(simple_return(value, reference))

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        def rolling_median(column: str, shift_fn) -> Column:
            neighbours = [
                shift_fn(column, offset).over(window)
                for offset in range(1, _NEIGHBOURS + 1)
            ]
            sorted_values = sort_array(array_compact(array(*neighbours)))
            return get(sorted_values, shiftright(size(sorted_values), 1))

        prev_close = lag(close).over(window)
        next_close = lead(close).over(window)
        ts, ratio = col("ts"), col("ratio")
        return df.withColumns(
            {
                "from_previous": abs_return(close, prev_close),
                "from_next": abs_return(close, next_close),
                "is_turn": (close - prev_close) * (close - next_close) > 0,
                "from_past_level": abs_return(
                    close, rolling_median(PRICE_OHLC.close, lag)
                ),
                "from_future_level": abs_return(
                    close, rolling_median(PRICE_OHLC.close, lead)
                ),
                "from_past_ratio": abs_return(ratio, rolling_median("ratio", lag)),
                "from_future_ratio": abs_return(ratio, rolling_median("ratio", lead)),
                "from_next_open": abs_return(close, lead(open_px).over(window)),
                "seconds_to_neighbour": least(
                    seconds_between(lag(ts).over(window), ts),
                    seconds_between(ts, lead(ts).over(window)),
                ),
            }
        )

    bars = drop_null_timestamps(spot).select("seq", *SYMBOL_TS_KEYS, *PRICE_OHLC)
    near_closes = deduplicate_latest(
        drop_null_timestamps(futures), SYMBOL_TS_KEYS, NEAR_MONTH_OHLC.close
    )
    joined = join_aggregate(bars, near_closes, SYMBOL_TS_KEYS, "left")
    ratios = joined.withColumn("ratio", try_divide(close, col(NEAR_MONTH_OHLC.close)))
    series = Series.plan(bars, ["symbol"], TIME_ORDER)
    return (
        series.slide(ratios, add_window_features, before=_NEIGHBOURS, after=_NEIGHBOURS)
        .withColumns(
            {
                "reversal": least("from_previous", "from_next")
                * col("is_turn").cast("int"),
                "from_both_levels": least("from_past_level", "from_future_level"),
                "from_both_ratios": least("from_past_ratio", "from_future_ratio"),
                "from_open": abs_return(close, open_px),
                "bar_range": abs_return(high, low),
                "outside_range": ((close > high) | (close < low)).cast("double"),
            }
        )
        .select("seq", *SYMBOL_TS_KEYS, *FEATURES)
        .fillna(MISSING_FEATURE_VALUE, FEATURES)
    )


def label_ticks(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label`` and ``data_split``. Every fifth ``seq`` is held out as ``test``."""
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("seq") % 5 == 0, "test")
        .otherwise("train")
    )
    return features.join(get_latest_labels(reviews), "seq", "left").withColumn(
        "data_split", split
    )


def fit_tick_model(ticks: DataFrame) -> PipelineModel:
    """Fit a random forest on the ``train`` split to predict the probability of a bad tick.

    Regression trees on a 0/1 target also handle single-class data. Rows are partitioned and sorted
    by ``seq`` alone, so the fit is independent of file layout and held-out labels.
    """
    train_df = ticks.filter("data_split = 'train'").selectExpr(
        "seq", *FEATURES, "double(label)"
    )
    n_rows = train_df.count()
    if n_rows == 0:
        # With no training labels, fit on one all-zero row so that the model scores every bar 0.
        train_df = ticks.sparkSession.range(1).selectExpr(
            *[f"0D AS {name}" for name in train_df.columns]
        )
    n_partitions = n_rows // _TRAINING_ROWS_PER_TASK + 1
    forest = RandomForestRegressor(
        predictionCol="p_bad", numTrees=20, maxDepth=6, minInstancesPerNode=3, seed=7
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    )
    return pipeline.fit(
        train_df.repartition(n_partitions, "seq").sortWithinPartitions("seq")
    )


def score_ticks(ticks: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the feature columns with the score ``p_bad`` and the flag ``predicted_bad``."""
    scored = model.transform(ticks).drop("features", *FEATURES)
    return scored.withColumn("predicted_bad", col("p_bad") >= 0.5)
