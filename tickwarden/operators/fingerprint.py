"""Table checksums that are independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, sha2, xxhash64


def compute_table_fingerprint(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows`` and ``fingerprint`` per group, or for the whole table if ``keys`` is empty.

    Row hashes are summed because identical pairs would cancel out under XOR. Spark's hash skips
    nulls, so each value is prefixed with a null indicator. Two seeds give 128 bits.
    """
    hash_inputs = [
        expr for name in sorted(df.columns) for expr in (isnull(name), col(name))
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38, 0)"))
        for seed in (1, 2)
    ]
    digest = sha2(concat_ws(":", count("*"), *hash_sums), 256)
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"), digest.alias("fingerprint")
    )
