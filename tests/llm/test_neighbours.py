"""Tests for HNSW nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from tests.llm.brute_force import top_k_by_inner_product
from tickwarden.llm.hnsw import Graph, HnswConfig
from tickwarden.llm.neighbours import build_index, nearest_neighbours
from tickwarden.llm.tables import EMBEDDINGS_SCHEMA


def make_clustered_vectors(count, dim, norm_sigma):
    """Generate random vectors, a third of which point in nearly the same direction as the first."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dim))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    norms = rng.lognormal(0, norm_sigma, (count, 1))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * norms).astype(
        np.float32
    )


@pytest.mark.parametrize("spread_of_norms", [0, 0.5])
def test_single_graph_meets_recall_target(spread_of_norms):
    vectors = make_clustered_vectors(3_000, 48, spread_of_norms).astype(float)
    graph = Graph.build(vectors, HnswConfig())
    assert graph.levels[0] > 0 and len(graph.links) == graph.offsets[-1]
    approx = graph.search(vectors[:200], 128)
    exact = np.argsort(-vectors[:200] @ vectors.T)
    assert (
        np.mean([np.isin(a[:20], b[:20]).mean() for a, b in zip(approx, exact)]) >= 0.95
    )


def test_sharded_index_meets_recall_target_with_exact_scores(spark):
    vectors = make_clustered_vectors(2_000, 32, 0.2)
    ids = np.arange(2_000) * 7 - 700
    vectors[1::4] = vectors[1]
    df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(df, shard_rows=600)
    assert index.n_shards == 3 and index.members.count() == 2_000
    hits = nearest_neighbours(index, df.where("vec_id < 0"), block_rows=40).toPandas()
    recalls = []
    for query, (_, top_k) in enumerate(hits.sort_values("rank").groupby("query_id")):
        assert top_k["rank"].tolist() == list(range(1, 21))
        assert sorted(zip(-top_k.score, top_k.vec_id)) == list(
            zip(-top_k.score, top_k.vec_id)
        )
        products = (
            vectors[np.searchsorted(ids, top_k.vec_id)].astype(float) * vectors[query]
        )
        assert top_k.score.tolist() == products.cumsum(axis=1)[:, -1].tolist()
        recalls.append(
            np.isin(
                top_k.vec_id, top_k_by_inner_product(ids, vectors, query, 20)
            ).mean()
        )
    assert len(recalls) == 100 and np.mean(recalls) >= 0.97


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    df = spark.createDataFrame(
        [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)], EMBEDDINGS_SCHEMA
    )
    df = df.selectExpr(
        "*", *[f"'mine' AS {name}" for name in ("node", "shard", "score", "rank")]
    )
    hits = nearest_neighbours(build_index(df), df.where("vec_id NOT BETWEEN 2 AND 4"))
    assert sorted(hits.collect()) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)]
