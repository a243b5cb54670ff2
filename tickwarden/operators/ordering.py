"""Sort orders for ordered windows, and the expressions that split them into blocks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, second, struct

from tickwarden.functions.clock import date_of, floor_to_minutes


@dataclass(frozen=True)
class Ordering:
    """A sort order and its candidate block expressions.

    Attributes:
        columns: the ascending sort columns.
        cuts: takes the target maximum rows per block and returns block expressions from coarse to
            fine. Rows with the same value of an expression are contiguous in the sort order, and
            each expression subdivides those before it.
    """

    columns: tuple[str, ...]
    cuts: Callable[[int], list[Column]]


def order_by_sequence(*columns: str) -> Ordering:
    """Order by ``columns``, the last of which is an integer that is unique given the others.

    The width of a range of that integer is therefore an upper bound on its row count.
    """
    *leading_cols, seq_col = columns

    def block_exprs(max_rows: int) -> list[Column]:
        widths = [
            width for width in (max_rows**3, max_rows**2, max_rows) if width < 2**63
        ]
        return [
            struct(*leading_cols, expr(f"{seq_col} div {width}")) for width in widths
        ]

    return Ordering(columns, block_exprs)


def order_by_time(*tiebreakers: str) -> Ordering:
    """Order by ``ts``. Ties are sorted and split as in ``order_by_sequence(*tiebreakers)``."""

    def block_exprs(max_rows: int) -> list[Column]:
        minute = floor_to_minutes(col("ts"))
        periods = [date_of("ts"), minute, struct(minute, second("ts"))]
        return periods + order_by_sequence("ts", *tiebreakers).cuts(max_rows)

    return Ordering(("ts", *tiebreakers), block_exprs)


ARRIVAL_ORDER = order_by_sequence("seq")
TIME_ORDER = order_by_time("seq")
