"""Work folders and intermediate tables under the cluster's shared ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickwarden.storage.files import resolve_hadoop_path
from tickwarden.storage.formats import create_parquet_writer

_active_stage_scope: ContextVar[list[str] | None] = ContextVar(
    "stage_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickwarden-"))
    return context.getCheckpointDir()


def get_scratch_path(spark: SparkSession, name: str) -> str:
    """Return the path of the named tickwarden scratch directory under the shared root."""
    return f"{shared_root(spark)}/tickwarden/{name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return get_scratch_path(spark, f"{prefix}-{uuid.uuid4().hex}")


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the enclosing ``temporary_stages`` block exits.

    Outside such a block, it is deleted when the application exits.
    """
    path = new_scratch_path(spark, prefix)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if (temp_paths := _active_stage_scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_paths.append(path)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a temporary directory and read it back.

    Downstream queries tolerate executor loss, benefit from column pruning, and are planned with
    accurate size statistics.
    """
    return _read_staged(create_temp_dir(df.sparkSession, "stage"), df)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then immediately delete its intermediate staging tables."""
    path = create_temp_dir(spark, "stage")
    with temporary_stages(spark):
        return _read_staged(path, compute())


def _read_staged(path: str, df: DataFrame) -> DataFrame:
    create_parquet_writer(df, "snappy").save(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables and temporary directories created inside the block."""
    temp_paths: list[str] = []
    token = _active_stage_scope.set(temp_paths)
    try:
        yield
    finally:
        _active_stage_scope.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
