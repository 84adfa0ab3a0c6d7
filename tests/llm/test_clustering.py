"""Tests for bit-plane arithmetic against NumPy and for k-means against a pure Python reference."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm import bit_planes
from regiocast.llm.clustering import assign_vectors, cluster_vectors
from regiocast.llm.queries import embedding_clusters
from regiocast.llm.vectors import Vectors
from tests.llm.made_up import collect_by_id, embeddings
from tests.support import assert_same_rows, sample_dir


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(vectors, k, num_iterations, seed):
    """Run integer k-means and return the (cluster, squared distance) by id, and the centroids."""
    centroids = [
        vectors[i] for i in sorted(vectors, key=lambda i: sha256(f"{seed}:{i}"))[:k]
    ]

    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(num_iterations):
        clusters = {}
        for vector in vectors.values():
            clusters.setdefault(find_nearest_centroid(vector)[0], []).append(vector)
        for cluster, members in clusters.items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return {
        vec_id: find_nearest_centroid(vector) for vec_id, vector in vectors.items()
    }, centroids


@settings(deadline=None, database=None)
@given(st.sampled_from([1, 63, 64, 65, 200]), st.integers(1, 27), st.integers(0, 99))
def test_popcounts_give_exact_dot_products_distances_and_sums(width, n_planes, seed):
    vectors = np.random.default_rng(seed).integers(0, 1 << n_planes, (7, width))
    vectors[0], vectors[1] = 0, (1 << n_planes) - 1
    planes = bit_planes.pack(vectors, n_planes)
    norms = bit_planes.dot_products(planes, planes)
    distances = bit_planes.squared_distances(planes, norms, planes[:3], norms[:3])
    assert (
        planes.shape == (7, n_planes, math.ceil(width / 64))
        and planes.dtype == np.uint64
    )
    assert norms.tolist() == np.square(vectors).sum(axis=1).tolist()
    assert (
        distances.tolist()
        == np.square(vectors[:3, None] - vectors).sum(axis=2).tolist()
    )
    assert (
        bit_planes.component_sums(planes, width).tolist()
        == vectors.sum(axis=0).tolist()
    )


@pytest.mark.parametrize(
    ("count", "width", "reach", "k", "rounds"),
    [
        (240, 70, 900, 5, 3),
        (90, 2, 2, 12, 10),
        (3, 4, 9, 8, 2),
        (20, 3, 0, 4, 1),
        (40, 5, 9, 3, 0),
    ],
    ids=["wide", "ties", "fewer than k", "all equal", "seeds only"],
)
def test_clusters_match_reference_with_duplicate_vectors(
    spark, count, width, reach, k, rounds
):
    x = np.random.default_rng(count).integers(-reach, reach + 1, (count, width)) - 5
    x[::3] = x[0]
    vectors = {7 * i - 30: vector for i, vector in enumerate(x.tolist())}
    df = embeddings(spark, vectors, "long").repartition(5)
    assignments_df, clusters_df = cluster_vectors(Vectors.of(df), k, rounds, seed=1)

    expected, centroids = reference_kmeans(vectors, k, rounds, seed=1)
    assert {
        vec_id: row[1:]
        for vec_id, row in collect_by_id(assignments_df, "vec_id").items()
    } == expected
    distances = [
        [dist for cluster, dist in expected.values() if cluster == i] for i in range(k)
    ]
    summary = [
        (i, centroid, len(distances[i]), sum(distances[i]))
        for i, centroid in enumerate(centroids)
    ]
    assert list(map(tuple, clusters_df.collect())) == summary


def test_assigns_new_vectors_to_nearest_saved_centroid(spark, tmp_path):
    rng = np.random.default_rng(4)
    train_vectors = dict(enumerate(rng.integers(0, 3, (40, 2)).tolist()))
    vectors = Vectors.of(embeddings(spark, train_vectors, "long"))
    assignments_df, clusters_df = cluster_vectors(vectors, k=6, rounds=2)
    clusters_df.write.parquet(str(tmp_path / "clusters"))
    clusters_df = spark.read.parquet(str(tmp_path / "clusters"))
    assert collect_by_id(
        assign_vectors(vectors, clusters_df), "vec_id"
    ) == collect_by_id(assignments_df, "vec_id")

    all_vectors = train_vectors | dict(
        enumerate(rng.integers(-5000, 5000, (30, 2)).tolist(), 100)
    )
    subset_df = clusters_df.where("cluster <> 0").orderBy("cluster", ascending=False)
    actual = collect_by_id(
        assign_vectors(Vectors.of(embeddings(spark, all_vectors, "long")), subset_df),
        "vec_id",
    )
    centroids = {row.cluster: np.array(row.centroid) for row in subset_df.collect()}
    assert {vec_id: (row.distance, row.cluster) for vec_id, row in actual.items()} == {
        vec_id: min(
            (np.square(centroid - vector).sum(), cluster)
            for cluster, centroid in centroids.items()
        )
        for vec_id, vector in all_vectors.items()
    }
    assert assign_vectors(
        Vectors.of(embeddings(spark, {}, "long")), subset_df
    ).isEmpty()
    with pytest.raises(ValueError, match="centroids of 2"):
        assign_vectors(vectors, clusters_df.limit(0))


def test_rejects_unquantized_and_overflowing_vectors(spark):
    with pytest.raises(TypeError, match="quantise"):
        cluster_vectors(Vectors.of(embeddings(spark, {1: [0.5, 0.5]})))
    with pytest.raises(OverflowError, match="64 bits"):
        cluster_vectors(Vectors.of(embeddings(spark, {1: [0.0, 1e30]})).quantized(1024))


@pytest.mark.parametrize("vectors", [{}, {1: [0.5] * 63, 2: [0.5] * 50_000}])
def test_returns_no_rows_when_no_vector_has_expected_dimension(
    spark, tmp_path, vectors
):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_clusters(spark, str(tmp_path)).collect() == []


def test_embedding_clusters_match_reference_on_sample_data(spark):
    pdf = pd.read_parquet(f"{sample_dir('odd')}/embeddings.parquet").dropna(
        subset="embedding"
    )
    vectors = {
        vec_id: [math.floor(1024 * value) for value in vector.tolist()]
        for vec_id, vector in zip(pdf.vec_id, pdf.embedding)
    }
    assignments, centroids = reference_kmeans(vectors, 8, 10, seed=3)
    inertias = [
        sum(dist for cluster, dist in assignments.values() if cluster == i)
        for i in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    actual_df = embedding_clusters(spark, sample_dir("odd"))
    assert actual_df.schema.simpleString() == (
        "struct<vec_id:bigint,cluster:int,distance:bigint,cluster_inertia:bigint,inertia:bigint,"
        "centroid_sha256:string>"
    )
    expected = [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, (cluster, distance) in assignments.items()
    ]
    assert_same_rows(actual_df, expected)
