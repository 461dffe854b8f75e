import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import executed_plan, values
from tidewharf.llm.queries import substring_dedup
from tidewharf.llm.recompression import window_anchors
from tidewharf.llm.substrings import remove_repeated_passages

WORD_HASHES = np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64)


def brute_force_dedup(rows, window=13):
    """Yield (id, deduplicated text, word count, removed word count) for each (id, text) row."""

    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        removed_positions = set()
        for pos, ngram in enumerate(get_ngrams(text) if doc_id is not None else ()):
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(pos, pos + window))
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, " ".join(kept_words), len(kept_words) + len(
            removed_positions
        ), len(removed_positions)


def assert_matches_brute_force(docs_df, rows, window=13):
    actual = values(
        remove_repeated_passages(docs_df, window),
        "doc_id",
        "text",
        "n_words",
        "n_removed",
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))


@settings(max_examples=400, deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 2, 3, 30]), st.sampled_from([1, 4, 13, 25]))
def test_window_anchor_is_independent_of_context(data, max_word_id, window):
    def draw_word_ids(min_size, max_size):
        return data.draw(
            st.lists(st.integers(0, max_word_id), min_size=min_size, max_size=max_size)
        )

    passage = draw_word_ids(window, window)
    anchors = set()
    for _ in range(3):
        prefix = draw_word_ids(0, 15)
        suffix = draw_word_ids(0, 15)
        anchors.add(
            window_anchors(WORD_HASHES[prefix + passage + suffix], window)[len(prefix)]
        )
    assert len(anchors) == 1 and anchors != {0}


def test_most_adjacent_windows_share_an_anchor():
    anchors = window_anchors(np.random.default_rng(2).choice(WORD_HASHES, 50_000), 13)
    assert np.mean(anchors[1:] != anchors[:-1]) < 0.3


@pytest.mark.parametrize("vocabulary, window", [(2, 13), (5000, 13), (4, 3)])
def test_repeated_passage_removal_matches_brute_force(spark, vocabulary, window):
    rng = random.Random(vocabulary)
    passages = [prose(rng, length, vocabulary) for length in (12, 13, 14, 26, 60) * 8]

    def make_text():
        return "\n".join(
            f"{prose(rng, 9, vocabulary)} {p}" for p in rng.sample(passages, 3)
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(-100, 1000), 150)]
    assert_matches_brute_force(documents(spark, rows).repartition(5), rows, window)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(3)
    passage = prose(rng, 20)
    other_passage = prose(rng, 30)
    long_text = prose(rng, 250_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\r\n"), (4, "too short"), (5, "too short")],
        *[
            (None, passage),
            (7, passage),
            (7, passage),
            (8, passage),
            (8, other_passage),
            (9, other_passage),
        ],
        *[(10, "la " * 13), (11, "la " * 40), (12, "la " * 12), (13, "né e 語 " * 9)],
        *[(14, "né e\v語\f" * 8), (15, long_text), (2**62, f"new {long_text} end")],
    ]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, rows)), rows)


def test_repeats_within_a_document_are_deduplicated_before_shuffle(spark, event_log):
    rows = [
        (doc_id, f"w{doc_id} " + "tick tock " * (500 + doc_id)) for doc_id in range(12)
    ]
    with event_log.work(spark) as metrics:
        assert_matches_brute_force(documents(spark, rows).repartition(4), rows)
    assert metrics["shuffled"] < 500


def test_removed_spans_are_word_positions(spark, tmp_path):
    passage = prose(random.Random(4), 15)
    documents(spark, [(1, passage), (2, f"a b {passage} c")]).write.parquet(
        f"{tmp_path}/docs"
    )
    deduped_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
    assert values(deduped_df, "doc_id", "removed")[1] == (2, [(2, 17)])
    assert "SinglePartition" not in executed_plan(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_words, n_removed in brute_force_dedup(rows)
    ]
    deduped_df = substring_dedup(spark, data_dir)
    assert values(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == sorted(expected)
