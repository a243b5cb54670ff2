"""Analyst labels for spot bars and evaluation of the rule-based checks against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr, lit, max_by, struct

from tickwarden.functions.anomaly import Anomaly

SPOT_RULES = (
    Anomaly.BACKWARD_JUMP,
    Anomaly.DUPLICATE_TIME,
    Anomaly.MISSING_CANDLE,
    Anomaly.OHLC,
    Anomaly.PRICE_SPIKE,
    Anomaly.PARITY_SPOT,
    Anomaly.DELTA_SPOT,
    Anomaly.MISPLACED,
)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null review verdict for each bar ``seq`` as ``label``."""
    latest_label = max_by("is_bad", struct("reviewed_at", "review_id"))
    labeled_reviews = reviews.filter(col("is_bad").isNotNull())
    return labeled_reviews.groupBy(col("spot_seq").alias("seq")).agg(
        latest_label.alias("label")
    )


def rule_accuracy(annotated_bars: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each spot rule's precision, recall and underlying counts over the labeled bars."""
    is_flagged = expr("anomaly_code & anomaly_bit != 0")
    is_bad = col("label")
    return (
        annotated_bars.join(get_latest_labels(reviews), "seq")
        .withColumn("anomaly_bit", explode(lit([rule.value for rule in SPOT_RULES])))
        .groupBy("anomaly_bit")
        .agg(
            count_if(is_flagged & is_bad).alias("n_caught"),
            count_if(is_flagged & ~is_bad).alias("n_false_alarms"),
            count_if(~is_flagged & is_bad).alias("n_missed"),
        )
        .selectExpr(
            "*",
            "try_divide(n_caught, n_caught + n_false_alarms) AS precision",
            "try_divide(n_caught, n_caught + n_missed) AS recall",
        )
    )
