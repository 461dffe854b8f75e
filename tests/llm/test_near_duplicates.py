import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.graphs import min_reachable_ids
from tests.support import values
from tidewharf.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tidewharf.llm.queries import simhash_near_dedup


def simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_clusters(rows, max_distance=3):
    fingerprints = np.array([simhash(text) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return Counter(
        zip(
            ids, fingerprints.view(np.int64).tolist(), min_reachable_ids(ids, adjacency)
        )
    )


def make_near_duplicate_docs(rng):
    texts = []
    for size in (2, 5, 40, 200):
        words = prose(rng, 300).split()
        for _ in range(size):
            variant = list(words)
            variant[rng.randrange(300)] = prose(rng, 1)
            texts.append(" ".join(variant))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "bucket_rows, max_distance", [(1024, 3), (40, 3), (1024, 0), (60, 2)]
)
def test_clusters_match_brute_force_regardless_of_bucket_size(
    spark, bucket_rows, max_distance
):
    rows = make_near_duplicate_docs(random.Random(1))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), 3, max_distance, bucket_rows
    )
    assert Counter(values(clusters_df)) == brute_force_clusters(rows, max_distance)


def edge_case_rows():
    long_text = prose(random.Random(2), 70_000)
    return [
        *[(5, None), (3, ""), (4, " \n"), (6, "One"), (7, "oNE"), (8, "one two")],
        *[(9, "É"), (10, "é")],
        *[
            (11, "a b c d"),
            (11, "a b c d"),
            (None, "A\tb c\nd"),
            (None, "only me"),
            (11, "other"),
        ],
        *[(12, long_text), (13, f"{long_text} end"), (14, "same same " * 127 + "same")],
    ]


def test_edge_case_clusters_match_brute_force(spark):
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    assert Counter(values(clusters_df)) == brute_force_clusters(edge_case_rows())


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [None, 3, 6, 8, 9, 10, 11, 11, 12, 14]


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits % 2**64:016x}", min_id)
        for doc_id, bits, min_id in brute_force_clusters(rows)
    ]
    assert values(simhash_near_dedup(spark, data_dir)) == sorted(expected)
