"""Executor-side I/O for writing, listing, scanning and reading raw source files.

Spark's built-in file sources are unsuitable: they ignore names starting with ``_`` or ``.``, skip
empty files, and expose neither line numbers nor a file's exact bytes. Tasks use Arrow's file
systems instead, which support local directories, HDFS, S3, Google Cloud Storage and Azure.
"""

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ESCAPED_PREFIX = "%escaped/"
_SAFE_NAME = re.compile(r"(?!\.\.?$)[A-Za-z0-9_ .+=@-]{1,200}")


def open_folder(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a Hadoop-style directory URI."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs.SubTreeFileSystem(base_path.rstrip("/") + path, file_system)


def encode_path(file_path: str) -> str:
    """Hex-encode a path that is unsafe or cannot be created; return other paths unchanged."""
    if ".csv/" not in file_path and all(
        map(_SAFE_NAME.fullmatch, file_path.split("/"))
    ):
        return file_path
    return (
        _ESCAPED_PREFIX
        + "/".join(re.findall(".{1,200}", file_path.encode().hex()))
        + ".csv"
    )


def decode_path(encoded_path: str) -> str:
    """Decode a path produced by ``encode_path``."""
    if not encoded_path.startswith(_ESCAPED_PREFIX):
        return encoded_path
    return bytes.fromhex(
        encoded_path.removeprefix(_ESCAPED_PREFIX).removesuffix(".csv").replace("/", "")
    ).decode()


def concat_content_by_file(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the ``content`` of consecutive rows with the same ``file_path``, per batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        offsets = pa.array(np.insert(runs.run_ends.to_numpy(), 0, 0))
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["content"]), b""
        )
        yield from zip(
            runs.values.to_pylist(), (content.as_buffer() for content in concatenated)
        )


def write_files(root: str, batches: Batches) -> Batches:
    """Write sorted rows to temporary files, renaming each when complete so retries are safe."""
    file_system = open_folder(root)
    for file_path, chunks in groupby(concat_content_by_file(batches), itemgetter(0)):
        encoded_path = encode_path(file_path)
        temp_path = f"{encoded_path}.{uuid.uuid4().hex}"
        if parent := posixpath.dirname(encoded_path):
            file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for _, content in chunks:
                file.write(content)
        file_system.move(temp_path, encoded_path)
    return iter(())


def hash_files(batches: Batches) -> Batches:
    """Compute each file's checksum and size. Rows must be sorted because SHA-256 is sequential."""
    for file_path, chunks in groupby(concat_content_by_file(batches), itemgetter(0)):
        checksum, n_bytes = hashlib.sha256(), 0
        for _, content in chunks:
            checksum.update(content)
            n_bytes += content.size
        row = {
            "file_path": file_path,
            "sha256": checksum.hexdigest(),
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([row])


def filter_csv_names(entries: list[fs.FileInfo]) -> list[str]:
    """Return the CSV file paths in a listing. Incomplete uploads have other extensions."""
    return [
        entry.path
        for entry in entries
        if entry.path.endswith(".csv") and entry.type != fs.FileType.Directory
    ]


def list_below(root: str, batches: Batches) -> Batches:
    """Recursively list the CSV files at each ``name``, which may be a file or a directory."""
    file_system = open_folder(root)
    for batch in batches:
        for entry in file_system.get_file_info(batch["name"].to_pylist()):
            is_dir = entry.type == fs.FileType.Directory
            selector = fs.FileSelector(entry.path, recursive=True)
            paths = filter_csv_names(
                file_system.get_file_info(selector) if is_dir else [entry]
            )
            yield pa.record_batch({"name": pa.array(paths, pa.string())})


def measure_files(
    root: str, piece_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    """Compute each file's checksum, size, line count and splits in a single streaming pass."""
    file_system = open_folder(root)
    for batch in batches:
        paths = batch["name"].to_pylist()
        rows = [
            {**_compute_file_metadata(file_system, path, piece_bytes), "root": root}
            for path in paths
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_ranges(batches: Batches) -> Batches:
    """Read byte ranges into ``content``, replacing ``root``, ``name``, ``start`` and ``length``."""
    range_columns = ["root", "name", "start", "length"]
    file_systems: dict[str, fs.FileSystem] = {}
    for batch in batches:
        passthrough_batch = batch.drop_columns(range_columns)
        byte_ranges = zip(*batch.select(range_columns).to_pydict().values())
        for row_index, (root, path, start, length) in enumerate(byte_ranges):
            if root not in file_systems:
                file_systems[root] = open_folder(root)
            with file_systems[root].open_input_file(path) as file:
                content = file.read_at(length, start)
            if len(content) != length:
                raise OSError(f"{path} has changed since the inventory was taken.")
            yield passthrough_batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )


def _compute_file_metadata(
    file_system: fs.FileSystem, path: str, split_bytes: int
) -> dict[str, Any]:
    checksum, splits = hashlib.sha256(), []
    n_bytes = n_lines = start = 0
    with file_system.open_input_stream(path, compression=None) as file:
        while chunk := file.read(split_bytes):
            checksum.update(chunk)
            if n_newlines := chunk.count(b"\n"):
                end = n_bytes + chunk.rindex(b"\n") + 1
                splits.append((start, end - start, n_lines + 1))
                start, n_lines = end, n_lines + n_newlines
            n_bytes += len(chunk)
    if start < n_bytes:
        n_lines += 1
        splits.append((start, n_bytes - start, n_lines))
    return {
        "file_path": decode_path(path),
        "name": path,
        "sha256": checksum.hexdigest(),
        "n_bytes": n_bytes,
        "n_lines": n_lines,
        "pieces": splits,
    }
