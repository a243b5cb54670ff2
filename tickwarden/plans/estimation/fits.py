"""Jobs that fit models to the raw tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tickwarden.models import carry, implied_vol, smile, tick_classifier
from tickwarden.sources.tables import read_tables
from tickwarden.storage.scratch import new_scratch_path, stage


def fit_carry_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cost of carry per symbol to validate the fixed rate used in cross-market checks."""
    return carry.fit_carry_rate(
        *read_tables(spark, data_dir, "spot_bars", "futures_bars")
    )


def fit_iv_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility smile per option snapshot as a baseline for detecting IV outliers."""
    return smile.fit_iv_smile(
        *read_tables(spark, data_dir, "option_quotes", "spot_bars")
    )


def solve_implied_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each option's implied volatility from its price, alongside the vendor's value."""
    quotes, spot = read_tables(spark, data_dir, "option_quotes", "spot_bars")
    return implied_vol.solve_implied_vol(quotes, spot)


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a vendor error classifier on analyst labels, save the model, and score every bar."""
    spot, futures, reviews = read_tables(
        spark, data_dir, "spot_bars", "futures_bars", "tick_reviews"
    )
    model_dir = f"{out_dir or new_scratch_path(spark, 'models')}/tick_classifier"
    features = tick_classifier.build_tick_features(spot, futures)
    ticks = stage(tick_classifier.label_ticks(features, reviews))
    tick_classifier.fit_tick_model(ticks).write().overwrite().save(model_dir)
    return tick_classifier.score_ticks(ticks, PipelineModel.load(model_dir))
