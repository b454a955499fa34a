from collections import Counter

import numpy as np
import pytest

from storeloss.llm import embedding_dedup, jobs
from storeloss.llm.embedding_dedup import EmbeddingDedup
from tests.llm.corpus import collect_by_id, classes, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def vectors_at_cosine(unit_vectors, cosine, rng):
    """Generate a random vector with exactly the given cosine similarity to each unit vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicate_groups(matrix):
    similarities = l2_normalize(matrix) @ l2_normalize(matrix).T
    return classes(range(len(matrix)), lambda a, b: similarities[a, b] >= 0.9)


@pytest.mark.parametrize("size", [100, 10**5, 10**8])
def test_lsh_maintains_recall_at_threshold_across_table_sizes(size):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    tables = EmbeddingDedup().tables(size)
    near_collisions = tables.buckets(vectors) == tables.buckets(
        vectors_at_cosine(vectors, 0.9, rng)
    )
    random_collisions = tables.buckets(vectors) == tables.buckets(vectors[::-1])
    assert near_collisions.any(axis=1).mean() >= 0.995
    assert random_collisions.mean() <= max(400 / size, 1e-5)


def test_sketches_accept_pairs_at_threshold_and_reject_distant_pairs():
    rng = np.random.default_rng(0)
    sketch = EmbeddingDedup().sketch()
    vectors = l2_normalize(rng.standard_normal((2000, 64)))
    near_matches, distant_matches = (
        sketch.near(
            sketch.of(vectors), sketch.of(vectors_at_cosine(vectors, cosine, rng))
        ).diagonal()
        for cosine in (0.9, 0.5)
    )
    assert near_matches.mean() >= 0.999 and distant_matches.mean() <= 0.005


def test_links_match_brute_force_with_borderline_pairs_and_skewed_bucket(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BYTES_PER_JOB", 1 << 19)
    rng = np.random.default_rng(1)
    anchors = l2_normalize(rng.standard_normal((100, 32)))
    dense_cluster = vectors_at_cosine(np.tile(anchors[0], (150, 1)), 0.96, rng)
    positives = vectors_at_cosine(anchors[:40], 0.9001, rng)
    negatives = vectors_at_cosine(anchors[40:80], 0.8999, rng)
    matrix = rng.permutation(
        np.vstack([anchors, 3 * positives, negatives, dense_cluster, anchors[[5] * 20]])
    )

    vectors = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    actual = EmbeddingDedup(recall=0.9999999, block_rows=32).link(vectors)
    assert collect_by_id(actual) == brute_force_duplicate_groups(matrix)


def test_links_match_brute_force_on_supplied_embeddings(spark, supplied):
    rows = jobs.read(spark, supplied, "embeddings").orderBy("vec_id").collect()
    expected = brute_force_duplicate_groups(np.array([row.embedding for row in rows]))
    assert collect_by_id(jobs.link_similar_embeddings(spark, supplied)) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 2.0]),
        (23, [-1.0, 2.0]),
        (None, [1.0, 1.1]),
    ]
    actual = EmbeddingDedup().link(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    )
    assert Counter(map(tuple, actual.collect())) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
        + [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
        + [(23, 1, 23, True)] * 2
    )


def test_empty_table(spark):
    assert EmbeddingDedup().link(table(spark, [], VECTOR_SCHEMA)).count() == 0
