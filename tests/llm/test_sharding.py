import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_no_python_operators,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import values
from tidewharf.llm.queries import kd_tree_shards
from tidewharf.llm.sharding import assign_shards, write_shards


def shard_bytes(assignments_df):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in values(assignments_df, "shard", "slot", "size"):
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return sizes


def test_shards_partition_by_metadata_without_python_operators(spark, event_log):
    rows = [(n, f"{n:05}", "ab"[n % 2], "xy"[n // 2 % 2]) for n in range(200)]
    with event_log.plans(spark) as plans:
        assignments_df = assign_shards(
            documents(spark, rows), ["source", "lang"], shards=4
        )
        actual = values(assignments_df, "key.doc_id", "shard")
    assert actual == [(n, 2 * (n % 2) + n // 2 % 2) for n in range(200)]
    assert_no_python_operators(plans)


def test_splits_at_byte_weighted_median(spark):
    rows = [(n, f"{n:09}") for n in range(90)] + [
        (n, f"{n:099}") for n in range(90, 99)
    ]
    assignments_df = assign_shards(documents(spark, rows), ["doc_id"], shards=2)
    assert values(assignments_df, "shard") == [0] * 90 + [1] * 9


def test_shards_stay_balanced_with_skewed_source_and_many_duplicates(spark):
    rng = random.Random(1)
    rows = [(n, "one and the same text", "hot") for n in range(700)]
    rows += [
        (n, f"{n}" * rng.randrange(1, 9), rng.choice("abc")) for n in range(700, 2000)
    ]
    total_bytes = sum(len(text) + 1 for _, text, _ in rows)
    assignments_df = assign_shards(
        documents(spark, rows), ["source"], target_bytes=total_bytes // 5 + 1
    )
    sizes = shard_bytes(assignments_df)
    assert sorted(sizes) == list(range(5))
    assert max(sizes.values()) - min(sizes.values()) < 70


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, None, None, None),
        (2, "", "a", None),
        (None, "né 語"),
        (4, "x" * 500_000),
    ]
    rows += [(5, "twice"), (5, "twice"), (5, "other")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assignments_df = assign_shards(docs_df, ["source", "lang", "n_chars"], shards=2)
    texts = [(row[1] or "").encode() for row in rows]
    expected = sorted((len(text) + 1, zlib.crc32(text)) for text in texts)
    assert values(assignments_df, "size", "text_crc32") == expected

    write_shards(docs_df, assignments_df, f"{tmp_path}/shards")
    shard_tables = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(shard_tables) == len(shard_bytes(assignments_df))
    assert all(
        table["slot"].to_pylist() == list(range(len(table))) for table in shard_tables
    )
    written_texts = Counter(
        text for table in shard_tables for text in table["text"].to_pylist()
    )
    assert written_texts == Counter(row[1] for row in rows)


def test_empty_corpus_has_no_shard_assignments(spark):
    assert (
        assign_shards(documents(spark, []), ["source", "n_chars"], shards=2).count()
        == 0
    )


@pytest.mark.parametrize(
    "sizing", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_rejects_missing_zero_or_conflicting_size_options(spark, sizing):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["source"], **sizing)


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assignments_df = kd_tree_shards(spark, data_dir)
    sizes = shard_bytes(assignments_df)
    assignments = values(assignments_df, "doc_id", "shard")
    assert sorted(sizes) == list(range(16)) and [
        doc_id for doc_id, _ in assignments
    ] == sorted(texts)
    assert all(
        size == pytest.approx(sizes.total() / 16, rel=0.12) for size in sizes.values()
    )
    assert len({(texts[doc_id], shard) for doc_id, shard in assignments}) == len(
        set(texts.values())
    )
