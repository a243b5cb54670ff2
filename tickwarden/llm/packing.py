"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Documents are hash-partitioned into fixed-size shards, which also mixes the sources. Each task
streams its shard through the tokenizer into a bounded pool and fills context windows from it. Texts
are shuffled once; token ids are never shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.llm.bin_slack import PackingPool
from tickwarden.llm.encoding import ID_BYTES, Encoder, serialize_token_ids
from tickwarden.llm.tables import text_or_empty

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_POOL_WINDOWS = 1024
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        """Return tokens ``[start, stop)``, relative to this piece, as a new piece."""
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return self._replace(start=self.start + start, ids=ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    max_slack: int = 8,
    shard_bytes: int = 96 << 20,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per piece.

    The output columns are doc_id, start, length, doc_tokens, sequence_id, offset and ids.
    ``eos_id`` is appended to every document, so a null or empty text yields only that token.
    ``start`` is the piece's token position in the document, and ``offset`` its position in the
    sequence. ``ids`` holds little-endian unsigned 32-bit integers. Sequence ids may have gaps.

    A document is split if it exceeds the capacity. It is also split to fill a window when no
    combination of whole pieces comes within ``max_slack`` of the capacity; set
    ``max_slack=capacity`` to disable this. Only the last sequence of a shard can therefore have
    more than ``max_slack`` padding.

    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    The tokenizer's JSON file is read on the driver and sent to the executors.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative."
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    n_shards = (
        1
        + (texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) // shard_bytes
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_docs in groupby(
            _encode_documents(batches, tokenizer_json, eos_id), itemgetter(0)
        ):
            windows = fill_windows(map(itemgetter(1), shard_docs), capacity, max_slack)
            rows = _assign_sequence_offsets(windows, first_id=shard << 32)
            while chunk := list(islice(rows, _PIECES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), schema=_PIECES_SCHEMA
                )

    # Salt with the input partition id to avoid skew from duplicates. Sort for deterministic retries.
    hashed_df = texts_df.withColumn("draw", xxhash64("doc_id", "text"))
    shard = pmod(xxhash64("draw", spark_partition_id()), lit(n_shards))
    sharded_df = hashed_df.withColumn("shard", shard.cast("int")).repartitionById(
        n_shards, "shard"
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "draw", "doc_id")
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens`` and ``ids``. A sequence is padded to the capacity unless
    its length is a power of two, since those can be batched by length without padding.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_parts, lit(b""), lambda acc, part: concat(acc, part)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", capacity * ID_BYTES, lit(serialize_token_ids([pad_id])))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, buffering a bounded number of tokens."""
    pool: PackingPool[Piece] = PackingPool()

    def fill_next_window() -> list[Piece]:
        window = pool.take_window(capacity)
        slack = capacity - sum(piece.length for piece in window)
        if slack > max_slack and pool.total:
            longest = pool.take_longest()
            window.append(longest.part(0, slack))
            pool.add(longest.length - slack, longest.part(slack, longest.length))
        return window

    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            pool.add(piece.length, piece)
        while pool.total > _POOL_WINDOWS * capacity:
            yield fill_next_window()
    while pool.total:
        yield fill_next_window()


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[tuple[int, Piece]]:
    """Tokenise each document, append ``eos_id`` and yield ``(shard, piece)``."""
    encoder = None
    eos_bytes = serialize_token_ids([eos_id])
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        shards = batch["shard"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        for shard, doc_id, ids in zip(shards, doc_ids, encoder.encode(batch["text"])):
            yield shard, Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + eos_bytes)


def _assign_sequence_offsets(
    windows: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for piece in window:
            doc_id, doc_tokens, start, ids = piece
            yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids
            offset += piece.length
