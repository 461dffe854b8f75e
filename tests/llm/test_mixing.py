import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_no_python_operators,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import values
from tidewharf.llm.mixing import (
    MixSettings,
    cycled_weights,
    build_mixed_blocks,
    build_mixed_documents,
    named_weights,
    permute_index,
    plan_mix,
    count_sampled_words,
)
from tidewharf.llm.queries import source_mix


def compute_expected_targets(sizes, weight_cycle=(5, 2, 1)):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return capped | shares
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(report_df, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    report_rows = report_df.collect()
    assert Counter((r.doc_id, r.size) for r in report_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in report_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(abs(sampled_counts[source] - targets[source]) <= 0.5 for source in sizes)


def make_unique_word_docs(rng, doc_counts):
    """Generate documents in which every word is unique and prefixed with its source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (
            doc_id,
            " ".join(f"{source}.{doc_id}.{i}" for i in range(rng.randrange(1, 60))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def test_permutation_is_bijective_and_depends_on_key(spark):
    sizes = F.explode(F.lit([1, 2, 7, 500])).alias("size")
    index_df = (
        spark.range(2)
        .select("id", sizes)
        .selectExpr("*", "explode(sequence(0, size - 1)) i")
    )
    permutations = defaultdict(list)
    permuted_col = permute_index(F.col("i"), F.col("size"), F.col("id"))
    for key, size, _, permuted_index in values(
        index_df.withColumn("image", permuted_col)
    ):
        permutations[key, size].append(permuted_index)
    assert all(
        sorted(order) == list(range(size)) for (_, size), order in permutations.items()
    )
    assert abs(np.corrcoef(permutations[0, 500], permutations[1, 500])[0, 1]) < 0.15


def test_shards_are_full_and_mixed_and_blocks_repeat_only_across_epochs(
    spark, event_log
):
    rows = make_unique_word_docs(
        random.Random(1), {"a": 40, "b": 400, "c": 30, "unwanted": 5}
    )
    docs = documents(spark, rows)
    settings = MixSettings(8000, block_words=8, shard_blocks=100)
    with event_log.plans(spark) as plans:
        mix = plan_mix(docs, named_weights({"a": 3, "b": 6, "c": 1}), settings)
        blocks = values(build_mixed_blocks(docs, mix))
        mixed_texts = values(build_mixed_documents(docs, mix), "text")
    assert_no_python_operators(plans)

    assert [block[:2] for block in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert sum(len(words) != 8 for *_, words in blocks) <= 5
    word_counts = Counter(word for *_, words in blocks for word in words)
    assert Counter(word[0] for word in word_counts.elements()) == {
        "a": 2400,
        "b": 4800,
        "c": 800,
    }
    assert word_counts == Counter(" ".join(mixed_texts).split())
    repeats = [
        word_counts[word]
        for _, text, source in rows
        if source == "a"
        for word in text.split()
    ]
    assert max(repeats) - min(repeats) == 1
    source_b_counts = [
        sum(b[0] == shard and b[2] == "b" for b in blocks) for shard in range(10)
    ]
    assert 42 < min(source_b_counts) < max(source_b_counts) < 78


def test_edge_case_rows_meet_capped_targets_regardless_of_partitioning(spark):
    rows = make_unique_word_docs(random.Random(2), {"Z": 2, "a": 60, "é": 20, None: 9})
    rows += [(900, None, "a"), (901, "", "a"), (902, "", "mute"), (None, "no id", "a")]
    rows += [
        (903, "twice over", "é"),
        (903, "twice over", "é"),
        (904, "long " * 30_000, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    settings = MixSettings(block_words=16)
    report_df, repartitioned_report_df = (
        count_sampled_words(plan_mix(df, cycled_weights([5, 2, 1]), settings))
        for df in (docs, docs.repartition(7))
    )
    assert_meets_targets(report_df, rows)
    assert values(report_df) == values(repartitioned_report_df)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, cycled_weights([1]))
    assert values(count_sampled_words(mix), "target", "taken") == [(0, 0)] * len(rows)
    assert build_mixed_documents(docs, mix).count() == 0


def test_sample_corpus_meets_targets(spark, data_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_sample_rows(data_dir, "documents")
    ]
    assert_meets_targets(source_mix(spark, data_dir), rows)
