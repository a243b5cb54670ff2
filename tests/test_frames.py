"""Test the shared DataFrame helpers on skewed data."""

import pytest
from pyspark.sql.functions import col

from tests.compare import physical_plan
from tickwarden.operators.frames import join_aggregate, top_n_per_key


@pytest.fixture
def lopsided(spark):
    """Yield a DataFrame where half the rows share a key, with the AQE skew thresholds lowered."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "hash(id) AS x"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_join_aggregate_splits_skewed_partitions_unlike_plain_join(lopsided):
    counts_df = lopsided.groupBy("key").count()
    plain_df = lopsided.join(counts_df, "key")
    skew_join_df = join_aggregate(lopsided, counts_df, ["key"])
    assert sorted(skew_join_df.collect()) == sorted(plain_df.collect())
    assert "skew=true" in physical_plan(skew_join_df)
    assert "skew=true" not in physical_plan(plain_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(lopsided):
    plan = physical_plan(top_n_per_key(lopsided, ["key"], [col("x")], 1_000, "rank"))
    assert "row_number(), 1000, Partial" in plan
