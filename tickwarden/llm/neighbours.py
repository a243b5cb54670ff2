"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Distinct vectors are hash-partitioned into fixed-size shards, so clusters of near-duplicates cannot
cause skew. Every query block searches every shard, and only the top hits are shuffled and merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickwarden.llm.hnsw import Graph, HnswConfig
from tickwarden.operators.frames import join_aggregate, top_n_per_key
from tickwarden.session import get_shuffle_partitions
from tickwarden.storage.scratch import stage

_NODES_SCHEMA = "width int, shard long, slot long, node long, embedding array<double>, links array<int>"
_HITS_SCHEMA = "query_id long, node long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index: two tables that can be persisted as is, plus metadata to read them.

    Attributes:
        nodes: one row per distinct vector, with its shard, its position in the shard (``slot``) and
            its flattened adjacency lists (``links``).
        members: maps every indexed ``vec_id`` to its ``node``, the smallest id with that vector.
    """

    nodes: DataFrame
    members: DataFrame
    n_shards: int
    degree: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` as doubles and its dimension (``width``) for valid rows.

    Drops rows with a null id and vectors that are null, empty or all zero or have a null or
    non-finite component. Valid rows are deduplicated by id, keeping the maximum vector.
    """
    df = df.select("vec_id", col("embedding").cast("array<double>").alias("embedding"))
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    deduped_df = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduped_df.withColumn("width", size("embedding"))


def build_index(
    df: DataFrame, shard_rows: int = 10_000, config: HnswConfig = HnswConfig()
) -> VectorIndex:
    """Index every valid (vec_id, embedding) row. Identical vectors share one node."""
    vectors_df = stage(filter_valid_vectors(df))
    distinct_df = stage(
        vectors_df.groupBy("width", "embedding").agg(F.min("vec_id").alias("node"))
    )
    members_df = join_aggregate(vectors_df, distinct_df, ["width", "embedding"]).select(
        "node", "vec_id"
    )
    n_shards = _group_count(distinct_df, shard_rows)

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("node", "ascending")])
        graph = Graph.build(_embedding_matrix(shard), config)
        return pa.table(
            {
                **{
                    name: shard[name]
                    for name in ("width", "shard", "node", "embedding")
                },
                "slot": np.arange(len(shard)),
                "links": pa.ListArray.from_arrays(
                    pa.array(graph.offsets, pa.int32()), graph.links
                ),
            }
        )

    sharded_df = distinct_df.withColumns(
        {"draw": xxhash64("node"), "shard": _group("node", n_shards)}
    )
    nodes_df = _spread(sharded_df, n_shards, "width", "shard").applyInArrow(
        build_shard_graph, _NODES_SCHEMA
    )
    return VectorIndex(stage(nodes_df), members_df, n_shards, config.degree)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each valid query's top k hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the original vectors, summed in order in double precision.
    Ranks start at 1, and ties go to the smaller id. A query only matches vectors of the same
    dimension and never its own id; it gets fewer than k rows if there are too few candidates. Other
    columns are ignored.
    """
    queries = stage(filter_valid_vectors(queries))
    n_blocks = _group_count(queries, block_rows)
    degree = index.degree

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            empty_ids = np.zeros(0, np.int64)
            return pa.table(
                {"query_id": empty_ids, "node": empty_ids, "score": np.zeros(0)}
            )
        return _search_shard(
            block.sort_by("vec_id"), shard.sort_by("slot"), degree, k + 1, beam_width
        )

    blocks_df = queries.withColumn("block", _group("vec_id", n_blocks))
    blocks_df = blocks_df.withColumn("shard", _explode_range(index.n_shards))
    shards_df = index.nodes.withColumn("block", _explode_range(n_blocks))
    keys = ("width", "shard", "block")
    n_groups = n_blocks * index.n_shards
    cogrouped = _spread(blocks_df, n_groups, *keys).cogroup(
        _spread(shards_df, n_groups, *keys)
    )
    hits_df = cogrouped.applyInArrow(search, _HITS_SCHEMA)

    # Keep k + 1 candidates throughout, because the self-match is only removed at the end.
    top_hits_df = top_n_per_key(
        hits_df, ["query_id"], [desc("score"), col("node")], k + 1, "rank"
    )
    members_df = top_n_per_key(index.members, ["node"], [col("vec_id")], k + 1, "rank")
    candidates_df = join_aggregate(
        top_hits_df.drop("rank"), members_df.drop("rank"), ["node"]
    )
    neighbours_df = candidates_df.filter(col("vec_id") != col("query_id"))
    ranked_df = top_n_per_key(
        neighbours_df, ["query_id"], [desc("score"), col("vec_id")], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _search_shard(
    block: pa.Table, shard: pa.Table, degree: int, k: int, beam_width: int
) -> pa.Table:
    links = shard["links"].combine_chunks()
    offsets = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    graph = Graph(_embedding_matrix(shard), links.flatten().to_numpy(), offsets, degree)
    queries = _embedding_matrix(block)
    slots = graph.search(queries, max(beam_width, k))

    scores = np.zeros(slots.shape)
    for query_values, node_values in zip(
        queries.T, np.ascontiguousarray(graph.vectors.T)
    ):
        scores += query_values[:, None] * node_values[slots]
    nodes = shard["node"].to_numpy()[slots]
    top_k = np.lexsort((nodes, -scores, slots < 0), axis=1)[:, :k]
    query_idx, rank_idx = np.nonzero(np.take_along_axis(slots, top_k, axis=1) >= 0)
    hit_idx = query_idx, top_k[query_idx, rank_idx]
    query_ids = block["vec_id"].to_numpy().astype(np.int64)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "node": nodes[hit_idx],
            "score": scores[hit_idx],
        }
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _group_count(df: DataFrame, rows_per_group: int) -> int:
    return max(-(-df.count() // rows_per_group), 1)


def _group(column: str, n_groups: int) -> Column:
    return pmod(xxhash64(column), lit(n_groups))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _spread(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``. Groups are small but slow, so avoid coalescing them."""
    n_partitions = max(4 * n_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartition(n_partitions, *keys).groupBy(*keys)
