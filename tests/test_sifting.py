"""Test that the bitmap join prefilter keeps every match and excludes most non-matching rows."""

import pytest

from tests.effort import effort_of
from tickwarden.operators import sifting
from tickwarden.storage.table import TableSpec, Table


@pytest.mark.parametrize(("words", "most"), [(1, 2_000), (sifting.BITMAP_WORDS, 110)])
def test_no_false_negatives_regardless_of_bitmap_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sifting, "BITMAP_WORDS", words)
    df = spark.range(2_000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    keys_df = spark.range(50).selectExpr("int(nullif(id, 0)) AS key")
    candidates, unmatched = (
        split_df.collect() for split_df in sifting.split_by_keys(df, keys_df, ["key"])
    )
    assert sorted(row.id for row in candidates + unmatched) == list(range(2_000))
    assert {row.key for row in unmatched}.isdisjoint(
        [None, *range(50), *(row.key for row in candidates)]
    )
    assert len(candidates) <= most


def test_replace_rows_avoids_shuffling_unaffected_rows(spark, tmp_path):
    layout = TableSpec({"id": "bigint", "batch": "bigint"}, compact=False)
    table = Table(spark, str(tmp_path / "table"), layout)
    df = spark.range(5_000).selectExpr("id", "id div 10 AS batch")
    table.overwrite(df)
    with effort_of(spark) as metrics:
        table.replace_rows(df.filter("batch = 0"), df.filter("id < 3"), ["batch"])
    assert sorted(row.id for row in table.read().collect()) == [
        0,
        1,
        2,
        *range(10, 5_000),
    ]
    assert metrics.shuffled_rows < 500
