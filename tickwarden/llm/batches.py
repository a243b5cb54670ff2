"""Running NumPy code over texts inside tasks, a small slice at a time."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickwarden.llm.tables import unique_column_name, text_or_empty

SLICE_BYTES = 1 << 19


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the ``len(texts) + 1`` bounds between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``n_bytes``. The default fits a CPU's cache."""
    _, bounds = flatten_text_bytes(texts)
    firsts = run_starts(bounds[:-1] // n_bytes)
    for first, stop in pairwise([*firsts, len(texts)]):
        yield texts.slice(first, stop - first)


def is_new(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(is_new(values))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def group_into_struct_lists(
    owners: np.ndarray, n_owners: int, **fields: Any
) -> pa.ListArray:
    """One list of structs for each owner, from entries that are sorted by owner."""
    bounds = np.searchsorted(owners, np.arange(n_owners + 1))
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries)


def annotate(
    docs: DataFrame,
    describe: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column
) -> DataFrame:
    """Every row with the columns of ``schema``, which ``describe`` computes from a slice of texts.

    They replace columns of the same name. A null text is empty, and bytes that are not UTF-8 read
    as U+FFFD. There is no shuffle, and only the text and any further ``inputs`` are sent to Python.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def described(texts: pa.Array, *others: pa.Array) -> pa.Array:
        results, first = [pa.array([], pa.struct(fields))], 0
        for part in iter_slices(texts):
            found = describe(part, *[other.slice(first, len(part)) for other in others])
            columns = [pa.array(found[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
            first += len(part)
        return pa.concat_arrays(results)

    # Marked nondeterministic, the function is not copied into a later filter and run twice.
    annotation = described.asNondeterministic()(
        make_valid_utf8(text_or_empty()), *inputs
    )
    name = unique_column_name(docs, "annotation")
    columns = {field: col(name)[field] for field in struct.names}
    return docs.withColumn(name, annotation).withColumns(columns).drop(name)
