import numpy as np
import pytest

from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.llm.graphs import min_reachable_ids
from tests.support import create_df, values
from tidewharf.llm.embeddings import (
    PivotIndex,
    cluster_embeddings,
    estimate_link_recall,
)
from tidewharf.llm.queries import embedding_near_dedup

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors):
    unit_vectors = units(vectors.astype(np.float32).astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = list(range(len(vectors)))
    return [
        (vec_id, n_links, min_id, min_id == vec_id)
        for vec_id, n_links, min_id in zip(
            ids, adjacency.sum(axis=1) - 1, min_reachable_ids(ids, adjacency)
        )
    ]


def collect_clusters(spark, vectors, **index_options):
    df = create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    return values(cluster_embeddings(df, index=PivotIndex(**index_options)))


@pytest.mark.parametrize("dimensions", [64, 384])
def test_near_threshold_pairs_have_high_recall_and_no_false_positives(
    spark, dimensions
):
    rng = np.random.default_rng(1)
    base = units(rng.normal(size=(3000, dimensions)))
    above = rotate_to_cosine(rng, base[:1000], 0.9501)
    below = rotate_to_cosine(rng, base[1000:2000], 0.9499)
    vectors = np.vstack([base, above, below])
    actual = np.array([n_links for _, n_links, *_ in collect_clusters(spark, vectors)])
    expected = np.array([n_links for _, n_links, *_ in brute_force_clusters(vectors)])
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.95 * expected.sum() == 0.95 * 2000


def test_recall_is_measured_against_brute_force(spark):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        list(enumerate([[1, 0], [1, 0.1], [1, 0.2], [0, 1], None])),
    )
    missing_link_df = create_df(
        spark, "vec_id bigint, n_links bigint", enumerate([1, 2, 1, 0, 0])
    )
    assert estimate_link_recall(vectors_df, missing_link_df) == 2 / 3
    assert (
        estimate_link_recall(vectors_df.filter("vec_id > 1"), missing_link_df) is None
    )


def test_large_clusters_duplicates_and_chains_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(2)
    base = units(rng.normal(size=(300, 32)))
    cluster = rotate_to_cosine(rng, base[[0] * 200], 0.9995)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    vectors = np.vstack(
        [base, cluster, cluster[:7], base[[0, 0, 5]], *chain[1:], 3 * base[6:8]]
    )
    vectors = rng.permutation(vectors)
    assert collect_clusters(spark, vectors, part_rows=30) == brute_force_clusters(
        vectors
    )


def test_zero_and_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1, 0]), (20, [1, 0]), (21, [2, 0.1])]
    rows += [(22, [1, 0, 0]), (None, [1, 0])]
    actual = values(
        cluster_embeddings(
            with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
        )
    )
    assert actual == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        *[(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(create_df(spark, VECTORS_SCHEMA, [])).count() == 0


def test_every_sample_vector_is_assigned_a_cluster(spark, data_dir):
    ids = sorted(row["vec_id"] for row in read_sample_rows(data_dir, "embeddings"))
    assert values(embedding_near_dedup(spark, data_dir), "vec_id") == ids
