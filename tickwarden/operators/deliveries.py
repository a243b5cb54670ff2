"""Vendor file deliveries. A file can be redelivered, and each delivery replaces it in full."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, substring_index

from tickwarden.functions.clock import date_of, floor_to_minutes
from tickwarden.operators.ordering import Ordering, order_by_sequence
from tickwarden.operators.series import Series
from tickwarden.storage.scratch import stage

DELIVERY_KEYS = ["file_path", "delivered_at"]

DELIVERY_ORDER = Ordering(
    ("delivered_at",),
    lambda _: [date_of("delivered_at"), floor_to_minutes(col("delivered_at"))],
)
PATH_ORDER = Ordering(
    ("file_path",),
    lambda _: [substring_index("file_path", "/", depth) for depth in (2, 3)],
)


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the lines from each file's latest delivery."""
    latest = lines.groupBy("file_path").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(stage(latest), DELIVERY_KEYS, "left_semi")


def add_arrival_offsets(files: DataFrame) -> DataFrame:
    """Add a per-file ``offset`` that converts line numbers to the feed's arrival sequence.

    Files are sorted bytewise by path, so the result does not depend on listing order.
    """
    files = files.withColumn("feed", substring_index("file_path", "/", 1))
    feed_series = Series.plan(files, ["feed"], PATH_ORDER)
    return feed_series.with_sum_before(files, "offset", col("n_lines")).drop("feed")


def diff_deliveries(lines: DataFrame) -> DataFrame:
    """Diff each delivery against the previous one, returning its status and line change counts.

    The status is ``new``, ``unchanged`` or ``changed``. Only lines of redelivered files are
    shuffled. Each line counts +1 for its own delivery and -1 for the next, which gives an exact
    text comparison without collecting a whole file in one task.
    """

    def link_deliveries(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "is_new": lag("delivered_at").over(window).isNull(),
                "next_at": lead("delivered_at").over(window),
            }
        )

    line_counts = stage(lines.groupBy(*DELIVERY_KEYS).agg(count("*").alias("n_lines")))
    deliveries = Series.plan(line_counts, ["file_path"], DELIVERY_ORDER).slide(
        line_counts, link_deliveries, 1, 1
    )
    lines_to_compare = lines.join(
        deliveries.filter("NOT is_new OR next_at IS NOT NULL"), DELIVERY_KEYS
    )
    signed_lines = (
        Series.plan(lines, DELIVERY_KEYS, order_by_sequence("line_no"))
        .with_position(lines_to_compare, "position")
        .selectExpr(
            "file_path",
            "line_text",
            "position",
            "stack(2, IF(is_new, NULL, delivered_at), 1, next_at, -1) AS (delivered_at, surplus)",
        )
        .filter("delivered_at IS NOT NULL")
    )
    net_count = F.sum("surplus").alias("surplus")
    differences = (
        signed_lines.groupBy(*DELIVERY_KEYS, "line_text", "position")
        .agg(net_count)
        .filter("surplus != 0")
        .groupBy(*DELIVERY_KEYS, "line_text")
        .agg(net_count)
        .groupBy(*DELIVERY_KEYS)
        .agg(
            expr("sum(greatest(surplus, 0)) AS added"),
            expr("sum(greatest(-surplus, 0)) AS removed"),
        )
    )
    return deliveries.join(differences, DELIVERY_KEYS, "left").selectExpr(
        *DELIVERY_KEYS,
        "IF(is_new, 'new', IF(added IS NULL, 'unchanged', 'changed')) AS status",
        "n_lines",
        "IF(is_new, n_lines, zeroifnull(added)) AS lines_added",
        "zeroifnull(removed) AS lines_removed",
    )
