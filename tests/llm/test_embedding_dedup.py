import numpy as np
import pytest

from orderloom.llm import embedding_dedup
from orderloom.llm.cross_polytope import CrossPolytope, rotate, unit_vectors
from orderloom.llm.embedding_dedup import with_near_duplicates
from tests.llm.helpers import (
    collect_sorted_by_id,
    make_df,
    compute_component_ids,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_vectors(vectors, cosines, rng):
    """Return a random vector with the given cosine similarity to each unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def outcome(spark, vectors, labels, **kwargs):
    df = make_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    return collect_sorted_by_id(with_near_duplicates(df, **kwargs), "vec_id")


def reference_adjacency_matrix(vectors, labels):
    normalized = unit_vectors(vectors.astype(np.float32))
    return (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_tiled_skewed_group_counts_each_link_once(spark, as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = unit_vectors(rng.normal(size=(400, 64)))
    cluster = rotate_vectors(
        np.tile(base_vectors[0], (250, 1)), rng.uniform(0.94, 1, 250), rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            *chain,
            np.tile(cluster[0], (80, 1)),
            7 * base_vectors[5:9],
        ]
    )
    labels = np.arange(len(vectors)) % 50 // 49
    actual = outcome(spark, vectors, labels, recall=1 - 1e-7, shard_size=40)

    adjacency = reference_adjacency_matrix(vectors, labels)
    component_ids = compute_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row[-2:] for row in actual] == [
        (component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


@pytest.fixture
def sent(monkeypatch):
    """Record the number of candidate vectors passed to verification in each run."""
    counts, original = [], embedding_dedup._verified
    monkeypatch.setattr(
        embedding_dedup,
        "_verified",
        lambda df, threshold: counts.append(df.count()) or original(df, threshold),
    )
    return counts


def test_pair_sharing_many_buckets_is_shuffled_once(spark, sent):
    rng = np.random.default_rng(4)
    base_vectors = unit_vectors(rng.normal(size=(200, 64)))
    actual = outcome(
        spark,
        np.vstack([base_vectors, rotate_vectors(base_vectors, 0.999, rng)]),
        np.zeros(400, int),
    )
    assert {row.n_links for row in actual} == {1} and sent[0] < 1.5 * len(actual)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, sent):
    rng = np.random.default_rng(3)
    base_vectors = unit_vectors(rng.normal(size=(6000, 64)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (3000, 1)), 0.997, rng)
    actual = outcome(spark, np.vstack([base_vectors, cluster]), np.zeros(9000, int))

    assert {row[-3:-1] for row in [actual[0], *actual[6000:]]} == {(3000, 0)}
    assert not any(row.n_links for row in actual[1:6000]) and sent[0] < 60 * len(
        cluster
    )


@pytest.mark.parametrize("dimensions", [64, 200])
def test_high_recall_just_above_threshold_and_no_links_just_below(spark, dimensions):
    rng = np.random.default_rng(1)
    base_vectors = unit_vectors(rng.normal(size=(2000, dimensions)))
    neighbors = rotate_vectors(base_vectors, np.repeat([0.93001, 0.92999], 1000), rng)
    actual = outcome(spark, np.vstack([base_vectors, neighbors]), np.zeros(4000, int))
    assert sum(row.n_links for row in actual[:1000]) >= 993
    assert not any(row.n_links for row in actual[1000:2000])


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None, 1.0],
        [1.0, nan],
        [-infinity, 1.0],
    ] * 2
    isolated_rows = [(vector, 1) for vector in invalid_vectors] + [
        ([1.0, 0.0], None)
    ] * 2
    isolated_rows += [([1.0], 1), ([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2)]
    linked_rows = [(90, [1.0, 0.0], 1), (90, [1.0, 0.0], 1), (91, [3e38, 1e37], 1)]
    linked_rows += [(None, [1e-40, 0.0], 1)]
    df = make_df(
        spark,
        [(n, *row) for n, row in enumerate(isolated_rows)] + linked_rows,
        VECTOR_SCHEMA,
    )
    result = with_near_duplicates(
        with_conflicting_columns(df, "kept", "content", "n_links")
    )
    actual = [(row.vec_id, *row[-3:]) for row in collect_sorted_by_id(result, "vec_id")]
    assert actual == [
        (None, 3, 90, False),
        *((n, 0, n, True) for n in range(len(isolated_rows))),
        *[(90, 3, 90, True)] * 2,
        (91, 3, 90, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_near_duplicates(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_rotation_preserves_angles():
    rng = np.random.default_rng(2)
    columns = rng.normal(size=(32, 10))
    rotated = rotate(columns, rng.choice([-1, 1], (3, 32, 1)))
    assert np.allclose(rotated.T @ rotated / 32**3, columns.T @ columns)


def test_hash_and_table_counts_grow_with_vector_count():
    small, large = (
        CrossPolytope.tuned(count, 64, 0.93, 0.99) for count in (1000, 10**10)
    )
    assert small.hashes < large.hashes and small.tables < large.tables
