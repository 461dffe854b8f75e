import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_no_python_operators,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, values
from tidewharf.llm.fingerprints import (
    fingerprint_texts,
    find_fingerprint_neighbours,
    fingerprint_similarity,
    with_neighbour_count,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def weighted_simhash(text):
    words, votes = split_words((text or "").lower()), np.zeros(64, int)
    for i in range(max(len(words) - 1, 1) if words else 0):
        term = " ".join(words[i : i + 2]).encode()
        is_set = (
            np.uint64(xxhash.xxh64_intdigest(term, 42))
            >> np.arange(64, dtype=np.uint64)
            & 1
        )
        votes += np.where(is_set, 1, -1) * min(len(term) // 7 + 1, 3)
    return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def clustered_fingerprints(rng):
    """Generate isolated fingerprints, plus clusters that differ in few bits to skew the buckets."""
    fingerprints = [rng.getrandbits(64) for _ in range(50)] + [0, 2**64 - 1]
    for size, n_varying_bits in [(5, 64), (30, 20), (250, 14)]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_varying_bits)
        flips = (rng.sample(bits, rng.randrange(5)) for _ in range(size))
        fingerprints += [centre ^ sum(1 << bit for bit in flipped) for flipped in flips]
    return list(map(signed, fingerprints))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_weighted_simhash(spark):
    long_text = prose(random.Random(1), 20_000)
    texts = [
        None,
        "",
        " \n",
        "Word",
        "a B",
        "of a extraordinarily longwinded 語 ÉTÉ",
        long_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a B"), (4, "same id, other text")]
    actual = values(fingerprint_texts(with_conflicting_columns(documents(spark, rows))))
    assert Counter(actual) == Counter(
        {(doc_id, weighted_simhash(text)) for doc_id, text in rows}
    )


def test_similarity_decreases_as_more_words_change(spark):
    rng, rows = random.Random(2), []
    for family in range(40):
        words = prose(rng, 200).split()
        for n_changed in (0, 10, 100, 200):
            rows.append(
                (
                    family,
                    n_changed,
                    " ".join([*words[n_changed:], prose(rng, n_changed)]),
                )
            )
    texts_df = create_df(spark, "family int, changed int, text string", rows)
    fingerprints_df = fingerprint_texts(texts_df, ["family", "changed"])
    base_df = fingerprints_df.filter("changed = 0").selectExpr(
        "family", "fingerprint AS original"
    )
    grouped = fingerprints_df.join(base_df, "family").groupBy("changed")
    means = values(
        grouped.agg(F.avg(fingerprint_similarity("fingerprint", "original")))
    )
    identical, minor_edit, half_changed, unrelated = (mean for _, mean in means)
    assert (
        identical == 1
        and minor_edit > 0.85
        and 0.6 < half_changed < 0.73
        and 0.45 < unrelated < 0.55
    )


@pytest.mark.parametrize(
    "radius, leading_blocks, bucket_rows",
    [(3, 2, 1024), (3, 3, 25), (1, 1, 50), (6, 2, 1024)],
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, leading_blocks, bucket_rows
):
    fingerprints = clustered_fingerprints(random.Random(radius))
    df = create_df(spark, "fingerprint bigint", [*fingerprints, None])
    neighbours_df = find_fingerprint_neighbours(df, radius, leading_blocks, bucket_rows)
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= radius
    }
    assert values(
        neighbours_df.select("fingerprint", F.explode("neighbours"))
    ) == sorted(expected)


def test_neighbour_counts_include_duplicates_and_use_no_python_operators(
    spark, event_log
):
    fingerprints = clustered_fingerprints(random.Random(4))
    df = with_conflicting_columns(
        create_df(spark, "bits bigint", [*fingerprints, None, None])
    )
    with event_log.plans(spark) as plans:
        counts_df = with_neighbour_count(df.withColumn("fingerprint", F.col("bits")))
        actual = values(counts_df, "bits", "n_near")
    expected = [
        (a, sum(hamming_distance(a, b) <= 3 for b in fingerprints) - 1)
        for a in fingerprints
    ] + [(None, 0)] * 2
    assert Counter(actual) == Counter(expected)
    assert_no_python_operators(plans)


def test_empty_corpus_has_no_fingerprints(spark):
    assert with_neighbour_count(fingerprint_texts(documents(spark, []))).count() == 0
