"""Replay stored tables through a streaming job to backfill data or test checkpoint recovery."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tickwarden.concurrency import run_concurrently
from tickwarden.operators.fingerprint import compute_table_fingerprint
from tickwarden.sources.schemas import RAW_TABLE_SCHEMAS, to_ddl
from tickwarden.sources.tables import read_table
from tickwarden.storage import files
from tickwarden.storage.formats import create_parquet_writer
from tickwarden.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
# Each row group is read by a single task, so small row groups spread a batch evenly across tasks.
BATCH_ROW_GROUP_ROWS = 65_536


def assign_batch_number(df: DataFrame, num_batches: int) -> Column:
    """Return each row's batch number, splitting ``seq`` into ranges of roughly equal row count."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.agg(percentile_approx("seq", quantiles, 100)).first()[0] or []
    return sum(
        ((col("seq") > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )


def _write_batches(df: DataFrame, out_dir: str, num_batches: int) -> None:
    """Write each non-empty batch separately, since a partitioned write would sort all rows."""
    batch_col = assign_batch_number(df, num_batches)
    for (batch_number,) in df.select(batch_col).distinct().collect():
        writer = create_parquet_writer(df.filter(batch_col == batch_number), "snappy")
        writer = writer.option("parquet.block.row.count.limit", BATCH_ROW_GROUP_ROWS)
        writer.save(f"{out_dir}/delivery={batch_number}", mode="overwrite")


def replay(
    job: StreamJob, data_dir: str, *table_names: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay raw tables through a job in arrival order and return the job's result.

    The tables are split into batches once, in an outbox directory. Each batch is moved to the job's
    inbox while the job is stopped; the job then starts from its checkpoint, processes the new files
    and stops. An interrupted replay resumes where it left off.

    Raises:
        ValueError: if the job's directory holds a replay of a table with a different fingerprint.
    """
    spark = job.spark
    outbox_dir = f"{job.root}/outbox"
    inbox_dir = f"{job.root}/inbox"

    def split_into_batches(name: str) -> None:
        df = read_table(spark, data_dir, name)
        fingerprint_path = f"{outbox_dir}/{name}/_MADE_FROM"
        fingerprint = compute_table_fingerprint(df).first().fingerprint
        stored_fingerprint = files.read_text_file(spark, fingerprint_path)
        if not stored_fingerprint:
            _write_batches(df, f"{outbox_dir}/{name}", batches)
            files.write_text_file(spark, fingerprint_path, fingerprint)
        elif stored_fingerprint != fingerprint:
            raise ValueError(
                f"{job.root} holds the replay of another {name}. Use a new folder."
            )

    def publish_batch(name: str, batch_number: int) -> DataFrame:
        pending_path = f"{outbox_dir}/{name}/delivery={batch_number}"
        if files.exists(spark, pending_path):
            files.move(spark, pending_path, f"{inbox_dir}/{name}/{batch_number}")
        return spark.readStream.schema(to_ddl(RAW_TABLE_SCHEMAS[name])).parquet(
            f"{inbox_dir}/{name}/*"
        )

    run_concurrently(
        spark, *[partial(split_into_batches, name) for name in table_names]
    )
    for batch_number in range(batches):
        streams = [publish_batch(name, batch_number) for name in table_names]
        job.start(*streams, availableNow=True).awaitTermination()
    return job.result()
