"""Exact substring deduplication using a suffix sort distributed across buckets.

A *window* is the first ``min_bytes`` bytes of a suffix. One row per suffix would be many times the
size of the corpus, so suffixes are grouped into *pieces*: runs of consecutive windows with the same
minimizer (lowest-hash q-gram). Equal windows share a minimizer, so buckets can be sorted independently.

1. Shuffle the piece hashes. A non-periodic piece that is alone in its bucket is resolved as unique.
2. Resolve identical pieces as duplicates, and keep one representative for the sort.
3. Fetch the bytes of unresolved buckets, and sort their suffixes by bucket-pointer refinement.
4. Repeat from 1 with a longer q-gram for skewed buckets with too many distinct pieces for one task.
   The last q-gram is the whole window, at which point each bucket has one distinct piece.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
    substring,
    transform,
)

from tickwarden.llm.batches import flatten_text_bytes, is_new, run_starts
from tickwarden.llm.suffixes import Pieces, split_into_pieces, find_repeated_windows
from tickwarden.llm.tables import join_findings, row_key, text_or_empty
from tickwarden.operators.frames import join_aggregate, union_all
from tickwarden.session import get_shuffle_partitions
from tickwarden.storage.scratch import stage

_KEY = "key struct<doc_id: long, text_hash: long>"
_LOCATION_SCHEMA = f"{_KEY}, origin int, start int, n_windows int"
_PIECES_SCHEMA = f"{_LOCATION_SCHEMA}, bucket long, digest long, is_periodic boolean"
_RANGES_SCHEMA = f"{_KEY}, start long, end long"
_REMOVAL_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"
_SORT_BYTES = 1 << 17


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, max_bucket: int = 2048
) -> DataFrame:
    """Deduplicate substrings, adding the ``removed`` byte ranges and ``kept`` bytes to every row.

    A byte is removed if it is in a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere,
    in the same text or another. All occurrences are removed, and matches never cross text boundaries.
    Ranges are maximal and sorted, with exclusive ends. They can split a character, which is why
    ``kept`` is binary; ``make_valid_utf8`` converts it back to text.

    Null text is treated as empty. Duplicate rows count as separate occurrences, and ids may be null
    or duplicated. The new columns replace any of the same name. ``max_bucket`` limits the number of
    distinct pieces sorted together and does not affect the result.
    """
    if min_bytes < 1 or max_bucket < 1:
        raise ValueError("min_bytes and max_bucket must be positive.")
    ranges = _find_duplicate_ranges(docs, min_bytes, max_bucket)
    findings = ranges.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    remove_udf = arrow_udf(_remove_ranges, _REMOVAL_SCHEMA)
    result = join_findings(docs, findings).withColumn(
        "removed", remove_udf(text_or_empty().cast("binary"), "removed")
    )
    return result.withColumns(
        {"removed": col("removed.removed"), "kept": col("removed.kept")}
    )


def _find_duplicate_ranges(
    docs: DataFrame, window_size: int, max_bucket: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover exactly the repeated windows."""
    doc_columns = [
        row_key().alias("key"),
        text_or_empty().cast("binary").alias("bytes"),
    ]
    texts = full_texts = docs.select(*doc_columns, lit(0).alias("origin"))

    def fetch_bytes(pieces: DataFrame) -> DataFrame:
        pieces_by_text = _group_pieces_by_text(pieces)
        if texts is not full_texts:
            return _extract_piece_bytes(
                join_aggregate(texts, pieces_by_text, ["key", "origin"]), window_size
            )
        # Use the same join as the final result so both joins reuse one shuffle of the documents.
        joined = join_findings(docs.select("doc_id", "text"), pieces_by_text)
        return _extract_piece_bytes(
            joined.select(*doc_columns, "origin", "wanted"), window_size
        )

    range_dfs = []
    for gram_size in sorted(
        {max(window_size * 2 // 5, 1), window_size - window_size // 25, window_size}
    ):
        pieces = _find_candidate_pieces(texts, window_size, gram_size)
        distinct_pieces = stage(
            pieces.groupBy("bucket", "digest").agg(
                (count("*") > 1).alias("is_copied"),
                F.min(struct("key", "origin", "start", "n_windows")).alias("first"),
            )
        )
        duplicate_digests = distinct_pieces.filter("is_copied")
        duplicates = join_aggregate(
            pieces, duplicate_digests, ["bucket", "digest"], "left_semi"
        )
        start = (col("origin") + col("start")).cast("long")
        end = start + col("n_windows") + (window_size - 1)
        range_dfs.append(
            duplicates.select("key", start.alias("start"), end.alias("end"))
        )

        unresolved = stage(_filter_unresolved_pieces(distinct_pieces))
        is_skewed = (col("n_variants") > max_bucket) & lit(gram_size < window_size)
        range_dfs.append(
            _find_ranges_by_suffix_sort(
                fetch_bytes(unresolved.filter(~is_skewed)), window_size
            )
        )
        if unresolved.filter(is_skewed).isEmpty():
            break
        texts = stage(fetch_bytes(unresolved.filter(is_skewed)).drop("bucket"))
    return union_all(range_dfs)


def _find_candidate_pieces(
    texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return the pieces that may contain a duplicate: those that share a bucket or are periodic."""

    def emit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if blocks := list(
                split_into_pieces(
                    *flatten_text_bytes(batch["bytes"]), window_size, gram_size
                )
            ):
                batch_pieces = Pieces(*map(np.concatenate, zip(*blocks)))
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(batch_pieces.text),
                        "origin": batch["origin"].take(batch_pieces.text),
                        "start": batch_pieces.start.astype(np.int32),
                        "n_windows": batch_pieces.n_windows.astype(np.int32),
                        "bucket": batch_pieces.bucket,
                        "digest": batch_pieces.digest,
                        "is_periodic": batch_pieces.is_periodic,
                    }
                )

    pieces = stage(texts.mapInArrow(emit_pieces, _PIECES_SCHEMA))
    may_repeat = (count("*") > 1) | bool_or("is_periodic")
    candidate_buckets = (
        pieces.groupBy("bucket")
        .agg(may_repeat.alias("may_repeat"))
        .filter("may_repeat")
    )
    return stage(join_aggregate(pieces, candidate_buckets, ["bucket"], "left_semi"))


def _filter_unresolved_pieces(distinct_pieces: DataFrame) -> DataFrame:
    """Return the distinct pieces of buckets where at least one piece has no exact duplicate."""
    bucket_stats = distinct_pieces.groupBy("bucket").agg(
        count("*").alias("n_variants"), bool_and("is_copied").alias("is_settled")
    )
    joined = join_aggregate(
        distinct_pieces, bucket_stats.filter("NOT is_settled"), ["bucket"]
    )
    return joined.select("bucket", "n_variants", "first.*")


def _group_pieces_by_text(pieces: DataFrame) -> DataFrame:
    """Collect each text's pieces into one row, so that the text is joined only once."""
    return pieces.groupBy("key", "origin").agg(
        collect_list(struct("bucket", "start", "n_windows")).alias("wanted")
    )


def _extract_piece_bytes(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract the bytes of each text's ``wanted`` pieces, with their document offset as ``origin``."""
    substrings = transform(
        "wanted",
        lambda piece: struct(
            piece.bucket.alias("bucket"),
            (col("origin") + piece.start).alias("origin"),
            substring(
                "bytes", piece.start + 1, piece.n_windows + (window_size - 1)
            ).alias("bytes"),
        ),
    )
    return texts.select("key", inline(substrings)).distinct()


def _find_ranges_by_suffix_sort(pieces: DataFrame, window_size: int) -> DataFrame:
    """Suffix-sort the pieces and return the byte ranges covered by repeated windows."""

    def emit_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            data, offsets = flatten_text_bytes(batch["bytes"])
            positions = find_repeated_windows(data, offsets, window_size)
            piece_idx = np.searchsorted(offsets, positions, "right") - 1
            run_offsets = np.flatnonzero(
                is_new(positions - np.arange(len(positions))) | is_new(piece_idx)
            )
            piece_idx = piece_idx[run_offsets]
            start = (
                positions[run_offsets]
                - offsets[piece_idx]
                + batch["origin"].to_numpy()[piece_idx]
            )
            end = start + np.diff(run_offsets, append=len(positions)) + window_size - 1
            yield pa.record_batch(
                {"key": batch["key"].take(piece_idx), "start": start, "end": end}
            )

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        emit_ranges, _RANGES_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket_starts = run_starts(rows["bucket"].to_numpy())
        _, offsets = flatten_text_bytes(rows["bytes"])
        batch_starts = bucket_starts[is_new(offsets[bucket_starts] // _SORT_BYTES)]
        yield from (
            rows.slice(start, stop - start) for start, stop in pairwise(batch_starts)
        )
        pending = [rows.slice(start) for start in batch_starts[-1:]]
    yield from pending


def _remove_ranges(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge each text's ranges, and concatenate the bytes outside them."""
    removed, retained = [], []
    for text, spans in zip(texts, covered):
        merged: list[dict[str, int]] = []
        for span in sorted(spans.as_py() or [], key=lambda span: span["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        data = text.as_py()
        starts, ends = [0, *(span["end"] for span in merged)], [
            span["start"] for span in merged
        ]
        retained.append(
            b"".join(data[start:end] for start, end in zip(starts, [*ends, len(data)]))
        )
        removed.append(merged)
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [pa.array(removed, ranges_type), pa.array(retained, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
