"""Vendor CSV formats and strict parsing of their lines into typed rows.

Spark's CSV source does not expose line numbers, and its parser accepts ``NaN``, padded numbers
and other values that are invalid in vendor files. Files are therefore read as numbered lines, and
only lines that match their format's regex are parsed with the declared schema.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    rtrim,
    when,
)

from tickwarden.sources import schemas
from tickwarden.sources.folder import read_lines

# Regexes for the vendor's representation of each data type.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = "-?+[0-9]{1,18}+"
FIELD_PATTERNS = {
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "date": _DATE_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]++)?+",
    "string": "[^,]*+",
}
# Fields are never quoted, so quote characters are treated as literal text.
_CSV_OPTIONS = {"quote": "", "columnNameOfCorruptRecord": "unreadable"}


@dataclass(frozen=True)
class CsvFormat:
    """The path convention and schema of one type of vendor file.

    Attributes:
        path_pattern: regex matching the full file path, relative to the source directory.
        fields: the declared schema. The first field is required; any other may be empty.
        per_symbol: whether the second path segment is a symbol.
        expiry_in_name: whether the file is named ``<trade date>_<expiry>.csv``.
    """

    path_pattern: str
    fields: schemas.Schema
    per_symbol: bool = True
    expiry_in_name: bool = False

    def owns_file(self) -> Column:
        """Return a predicate that is true when ``file_path`` matches this format."""
        return col("file_path").rlike(rf"\A{self.path_pattern}\z")

    def select_files(self, df: DataFrame) -> DataFrame:
        """Filter to this format's files and add any ``symbol`` and ``expiry`` from their paths."""
        df = df.filter(self.owns_file())
        if self.per_symbol:
            df = df.withColumn("symbol", expr("split_part(file_path, '/', 2)"))
        return (
            df.withColumn("expiry", _parse_expiry_from_path())
            if self.expiry_in_name
            else df
        )

    def line_pattern(self) -> str:
        """Return a regex matching lines with the expected number of well-formed fields."""
        required, *optional = (FIELD_PATTERNS[dtype] for dtype in self.fields.values())
        return rf"\A{required}{''.join(f',(?:{field})?+' for field in optional)}\r?\z"


SPOT_CSV = CsvFormat(r"spot/[^/]+/[^/]+\.csv", schemas.SPOT_FIELDS)
FUTURES_CSV = CsvFormat(r"futures/[^/]+/[^/]+\.csv", schemas.FUTURES_FIELDS)
OPTIONS_CSV = CsvFormat(
    r"options/[^/]+/[^/]+\.csv", schemas.OPTION_FIELDS, expiry_in_name=True
)
VIX_CSV = CsvFormat(r"aux/vix\.csv", schemas.VIX_FIELDS, per_symbol=False)
FLOWS_CSV = CsvFormat(r"aux/flows\.csv", schemas.FLOW_FIELDS, per_symbol=False)

# Main warehouse table -> format of its source files.
FORMATS = {
    "spot": SPOT_CSV,
    "futures": FUTURES_CSV,
    "options": OPTIONS_CSV,
    "vix": VIX_CSV,
    "fii_dii": FLOWS_CSV,
}


def matches_any_format(formats: Iterable[CsvFormat]) -> Column:
    """Return a predicate that is true when ``file_path`` matches any of the formats."""
    return reduce(operator.or_, [csv_format.owns_file() for csv_format in formats])


def parse_lines(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse the format's files into one row per data line, skipping headers and empty lines.

    Adds the path-derived columns, ``accepted``, and the typed fields, which are all null unless the
    line is accepted. ``line_text`` and ``reason`` are populated only for rejected lines.
    """
    return _parse(csv_format.select_files(lines), csv_format)


def parse_files(inventory: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse an inventory's files like ``parse_lines``, without opening files of other formats."""
    return _parse(read_lines(csv_format.select_files(inventory)), csv_format)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the file path, line number, text and reason for each rejected line."""
    return parsed.filter(~col("accepted")).select(
        "file_path", "line_no", "line_text", "reason"
    )


def _parse_expiry_from_path() -> Column:
    pattern = rf"/({_DATE_PATTERN})_({_DATE_PATTERN})\.csv\z"
    trade_date, expiry = (
        regexp_extract("file_path", pattern, group).try_cast("date") for group in (1, 2)
    )
    return when(trade_date.isNotNull(), expiry)


def _parse(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    text = col("line_text")
    well_formed_text = when(
        text.rlike(csv_format.line_pattern()), rtrim(text, lit("\r"))
    )
    schema = schemas.to_ddl({**csv_format.fields, "unreadable": "string"})
    has_all_fields = regexp_count(text, lit(",")) == len(csv_format.fields) - 1
    malformed_reason = when(has_all_fields, "malformed field").otherwise(
        "wrong number of fields"
    )
    reason = when(isnull("record"), malformed_reason)
    reason = reason.when(isnotnull("record.unreadable"), "impossible date or time")
    if csv_format.expiry_in_name:
        reason = reason.when(isnull("expiry"), "no expiry in the file name")

    passthrough_columns = [
        name
        for name in lines.columns
        if name not in ("file_path", "line_no", "line_text")
    ]
    return (
        lines.filter((col("line_no") != 1) & ~text.isin("", "\r"))
        .withColumn("record", from_csv(well_formed_text, schema, _CSV_OPTIONS))
        .withColumn("reason", reason)
        .selectExpr(
            "file_path",
            "line_no",
            *passthrough_columns,
            "reason IS NULL AS accepted",
            *[
                f"IF(reason IS NULL, record.{name}, NULL) AS {name}"
                for name in csv_format.fields
            ],
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
        )
    )
