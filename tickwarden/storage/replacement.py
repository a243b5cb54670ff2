"""Determine how replacing source files affects a date-partitioned table, without a full read.

Rows arrive in source file order, and the rules only use small row windows. An index of the
symbol-days in each file is therefore enough to find the days whose results can change and the rows
needed to recompute them. Only the few index columns are scanned across the whole table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, lit

from tickwarden.operators.frames import SYMBOL_DAY_KEYS, union_all
from tickwarden.storage.scratch import stage
from tickwarden.storage.table import Table

_FILE_DAY_KEY = ["symbol", "source_file", "trade_date"]


@dataclass(frozen=True)
class Replacement:
    """A pending replacement of some of a table's source files.

    Attributes:
        files: the names of the files being replaced, in a ``source_file`` column.
        added: the new rows of those files, with a ``trade_date`` column.
        outline: a file index with the symbol, source_file, trade_date and (if present) expiry of
            the old and new rows. ``is_replaced`` flags the replaced files, and ``remains`` flags
            the entries that exist after the replacement.
    """

    store: Table
    files: DataFrame
    added: DataFrame
    outline: DataFrame

    @classmethod
    def of(
        cls, store: Table, files_df: DataFrame, added_df: DataFrame
    ) -> "Replacement":
        """Index the table before and after ``added_df`` replaces the distinct ``files_df``."""
        columns = _FILE_DAY_KEY + [
            name for name in added_df.columns if name == "expiry"
        ]
        replaced_df = files_df.selectExpr("source_file", "true AS is_replaced")
        old_df = (
            store.read()
            .select(*columns)
            .distinct()
            .join(replaced_df, "source_file", "left")
        )
        old_df = old_df.selectExpr(
            *columns, "is_replaced", "is_replaced IS NULL AS remains"
        )
        new_df = added_df.selectExpr(
            *columns, "true AS is_replaced", "true AS remains"
        ).distinct()
        return cls(store, files_df, added_df, stage(old_df.unionByName(new_df)))

    @property
    def remaining(self) -> DataFrame:
        """The file index of the table after the replacement."""
        return self.outline.filter("remains")

    def disturbed_days(self, files_before: int, files_after: int) -> DataFrame:
        """Return the symbol-days of the replaced files and the given number of adjacent files."""
        return (
            _select_with_neighbours(
                self.outline, "is_replaced", files_before, files_after
            )
            .select(*SYMBOL_DAY_KEYS)
            .distinct()
        )

    def files_around(
        self, days_df: DataFrame, files_before: int, files_after: int
    ) -> DataFrame:
        """Return the index entries of remaining files covering ``days_df`` and their neighbours."""
        flagged_df = self.remaining.join(
            days_df.withColumn("is_wanted", lit(True)), SYMBOL_DAY_KEYS, "left"
        )
        return _select_with_neighbours(
            flagged_df, "is_wanted", files_before, files_after
        )

    def outdated_rows(self) -> DataFrame:
        """Return the currently stored rows of the files being replaced."""
        stored_df = self._stored_on(self.outline.filter("NOT remains"))
        return stored_df.join(self.files, "source_file", "left_semi")

    def rows_of(self, index_df: DataFrame) -> DataFrame:
        """Return the post-replacement rows for ``index_df``, reading only its date partitions."""
        index_df = stage(index_df)
        retained_df = self._stored_on(index_df).join(
            self.files, "source_file", "left_anti"
        )
        return union_all([retained_df, self.added]).join(
            index_df, _FILE_DAY_KEY, "left_semi"
        )

    def _stored_on(self, index_df: DataFrame) -> DataFrame:
        return self.store.read_folders(self.store.layout.folders_of(index_df))


def _select_with_neighbours(
    index_df: DataFrame, flag_col: str, files_before: int, files_after: int
) -> DataFrame:
    """Return the index entries of the flagged files and their neighbours.

    The size of each window partition is bounded by the number of calendar days.
    """
    symbol_window = Window.partitionBy("symbol")
    ranked_df = index_df.withColumn(
        "file_no", dense_rank().over(symbol_window.orderBy("source_file"))
    )
    is_near = F.max(flag_col).over(
        symbol_window.orderBy("file_no").rangeBetween(-files_after, files_before)
    )
    return ranked_df.withColumn("is_near", is_near).filter("is_near")
