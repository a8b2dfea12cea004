"""Test the vector index against brute-force nearest neighbor search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm import neighbors
from shelfledger.llm.centroids import (
    CentroidGraph,
    ProbeConfig,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from shelfledger.llm.neighbors import build_index, search, tune_probe
from tests.builders import values
from tests.llm.rows import table, with_clashing_columns


def create_embeddings_df(spark, rows):
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(n_clusters):
    rng = np.random.default_rng(0)
    return 2 * rng.normal(size=(n_clusters, 24))[
        np.arange(4000) % n_clusters
    ] + rng.normal(size=(4000, 24))


@pytest.mark.parametrize("n_clusters", [20, 4000])
def test_search_meets_recall_target_with_exact_scores(spark, n_clusters):
    vectors = generate_clustered_vectors(n_clusters)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    probe, estimated_recall = tune_probe(index, 5)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    results = values(
        search(index, queries_df, 5, probe, block_rows=500),
        "query_id",
        "vec_id",
        "score",
    )

    similarities = normalize_vectors(vectors) @ normalize_vectors(
        vectors
    ).T - 9 * np.eye(len(vectors))
    recall = np.mean(
        [
            vec_id in np.argsort(-similarities[query_id])[:5]
            for query_id, vec_id, _ in results
        ]
    )
    assert (
        len(results) == len(set(results)) == 400
        and recall >= 0.9
        and abs(recall - estimated_recall) < 0.05
    )
    assert all(
        math.isclose(score, similarities[query_id, vec_id], abs_tol=1e-14)
        for query_id, vec_id, score in results
    )
    assert (
        probe.max_lists < len(index.list_sizes) / 2
        and 4000 < index.list_sizes.sum() <= 16_000
    )


def test_search_handles_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERIES_PER_TASK", 5)
    vectors = generate_clustered_vectors(20)[:1500]
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 50 = 0"),
        block_rows=64,
    )
    assert result_df.count() == 150
    duplicate_matches = values(
        result_df.filter("query_id IN (0, 150)"), "query_id", "rank", "vec_id"
    )
    assert [vec_id for *_, vec_id in duplicate_matches] == [
        3,
        6,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_lists_stay_balanced_on_skewed_data_and_graph_finds_nearest_centroid():
    vectors = normalize_vectors(
        np.vstack([generate_clustered_vectors(1), generate_clustered_vectors(50)[:400]])
    ).astype(np.float32)
    centroids = fit_balanced_centroids(vectors, 110)
    assignments = find_nearest_centroids(vectors, centroids, 1)[0][:, 0]
    assert np.bincount(assignments).max() < 3 * 40
    graph = CentroidGraph.of(np.arange(110), centroids)
    assert (
        np.mean(
            [
                graph.walk(vector, 8)[0][0] == centroid_id
                for vector, centroid_id in zip(vectors[::10], assignments[::10])
            ]
        )
        > 0.98
    )
    assert (
        len(graph.select(vectors[-1], ProbeConfig(50, 1.0), 1))
        == 1
        < len(graph.select(vectors[-1], ProbeConfig(50, 9.0), 1))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [3.0]),
        (3, [0.0, 1e-300]),
        (None, [1.0, 0.0]),
    ]
    embeddings = with_clashing_columns(
        create_embeddings_df(spark, [*embeddings, *enumerate(invalid_vectors, 10)]),
        ["lists", "block", "score"],
    )
    index = build_index(embeddings)
    assert values(search(index, embeddings.filter("vec_id NOT IN (1, 2, 3)"))) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, 0),
    ]
    assert search(index, embeddings.limit(0)).isEmpty()
    assert search(build_index(embeddings.limit(0)), embeddings).isEmpty()
    assert search(
        build_index(single_vector_df := embeddings.filter("vec_id = 0")),
        single_vector_df,
    ).isEmpty()
