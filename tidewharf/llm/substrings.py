"""Substring deduplication: remove passages that already occur in an earlier document.

Comparing every sliding window of words would shuffle several times the corpus size. Instead:

1. Recompress each text and shuffle only the high-level symbols that anchor its windows, each with
   a hash of the words in those windows. Equal windows have equal anchors, so matching on anchors
   finds every duplicate. If the content hashes also match, the duplicate is confirmed.
2. Where they differ, which happens at the ends of a duplicate, compare the windows individually.
3. Remove the words covered by windows that occur in an earlier document.

A duplicate requires a match on more than 120 hash bits. Each chunk of texts (`slab`) resolves its
own duplicates first and emits only its earliest document for each hash, so a passage that occurs
in millions of documents does not skew a single task.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.llm.recompression import hash_ngrams, window_anchors
from tidewharf.llm.slabs import (
    Bytes,
    changes,
    lists,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
)
from tidewharf.sources.scratch import materialize

WINDOW_WORDS = 13

# A span is a range of window starts in one text; `name` and `second_name` are its hashes. `name` is
# null if the span was resolved within its chunk, and `second_name` is null if its windows must be
# compared individually. `echoes` lists the other spans of the same text with the same hashes.
_SPANS_SCHEMA = """doc_id bigint, text_crc bigint, start int, end int, name bigint, second_name bigint,
    echoes array<struct<start: int, end: int>>"""
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: int, end: int>>"""


class _Words(NamedTuple):
    """The words of a chunk of texts, flattened into one array."""

    spelling: pa.Array
    offsets: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        word_bytes, offsets = Bytes.of(texts).words()
        return cls(word_bytes.to_arrow(), offsets, parent_indices(offsets))

    def names(self) -> np.ndarray:
        """Return two 64-bit hashes for each word."""
        encoded = self.spelling.dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .take(encoded.indices.to_numpy(), axis=0)
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return a mask of the words that start a full window within their text."""
        return np.arange(len(self.row)) + window <= self.offsets[1:][self.row]

    def covered(self, spans: pa.Array, repeated: bool, overhang: int = 0) -> np.ndarray:
        """Flag the words in, or up to `overhang` words after, spans with this `repeated` value."""
        mask = pc.equal(spans.flatten().field("repeated"), repeated)
        rows = pc.list_parent_indices(spans).filter(mask).to_numpy()
        items = spans.flatten().filter(mask)
        starts, ends = (
            np.minimum(self.offsets[rows] + bound, self.offsets[rows + 1])
            for bound in (
                items.field("start").to_numpy(),
                items.field("end").to_numpy() + overhang,
            )
        )
        n_starts, n_ends = (
            np.bincount(pos, minlength=len(self.row) + 1) for pos in (starts, ends)
        )
        return np.cumsum(n_starts - n_ends)[:-1] > 0

    def spans(
        self, positions: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted positions into contiguous spans, splitting where text or `keys` change."""
        is_start = changes(
            positions - np.arange(len(positions)), self.row[positions], *keys
        )
        return positions[is_start], positions[np.roll(is_start, -1)] + 1

    def in_own_text(self, starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
        """Return the spans as `start` and `end` offsets relative to the start of their text."""
        text_starts = self.offsets[self.row[starts]]
        bounds = [np.int32(starts - text_starts), np.int32(ends - text_starts)]
        return pa.StructArray.from_arrays(bounds, ["start", "end"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns
    one row per input row: `doc_id`, `text` (the remaining words, joined by one space), `n_words`,
    `n_removed` and the `removed` spans, as zero-based word offsets with exclusive ends.

    Null text is treated as empty, and texts shorter than the window keep all their words. Rows with
    the same id are not deduplicated against each other; rows with a null id are never matched.
    """
    if window < 1:
        raise ValueError(f"a window must hold at least one word, not {window}")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    candidates = materialize(
        _group_spans_by_document(_classify_anchor_spans(texts, window))
    )
    # Both joins shuffle the same texts on the same join key, so Spark reuses the exchange.
    duplicates = _group_spans_by_document(
        _find_repeated_windows(_with_spans(texts, candidates), window)
    )
    return _with_spans(texts, duplicates).mapInArrow(
        partial(_remove_repeated_spans, window), _RESULT_SCHEMA
    )


def _classify_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the `repeated` spans, and those whose anchor also occurs with different content."""
    keyed_texts = texts.dropna(subset="doc_id").select("*", _text_crc())
    by_anchor = Window.partitionBy("meeting")
    content_hash = F.col("second_name")
    is_resolved = F.col("name").isNull()
    hash_or_zero = F.zeroifnull(content_hash)
    content_differs = F.min(hash_or_zero).over(by_anchor) < F.max(hash_or_zero).over(
        by_anchor
    )
    return (
        _extract_spans(keyed_texts, partial(_find_anchor_spans, window))
        .withColumns({"rows": F.count("*").over(by_anchor), "differ": content_differs})
        .filter(is_resolved | (F.col("rows") > 1))
        .withColumn(
            "repeated",
            content_hash.isNotNull() & (is_resolved | _is_later_occurrence()),
        )
        .filter(is_resolved | F.col("repeated") | F.col("differ"))
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    spans = _extract_spans(texts, partial(_find_window_spans, window))
    return spans.withColumn(
        "repeated", F.col("name").isNull() | _is_later_occurrence()
    ).filter("repeated")


def _extract_spans(texts: DataFrame, find_spans: Callable) -> DataFrame:
    """Apply `find_spans` and add the shuffle key `meeting`: the span's hash, or `doc_id` if null.

    Which spans a chunk resolves depends on the documents in it. Sorting keeps the output
    deterministic when a task is retried after executor loss.
    """
    spans = texts.sortWithinPartitions("doc_id", "text_crc").mapInArrow(
        find_spans, _SPANS_SCHEMA
    )
    return spans.withColumn("meeting", F.coalesce("name", "doc_id"))


def _is_later_occurrence() -> Column:
    return F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("meeting", "second_name")
    )


def _text_crc() -> Column:
    """Return a checksum that distinguishes texts with the same id."""
    return F.crc32(F.col("text").cast("binary")).alias("text_crc")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    occurrences = F.array_append(
        F.coalesce("echoes", F.array()), F.struct("start", "end")
    )
    return (
        spans.select("doc_id", "text_crc", "repeated", F.inline(occurrences))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("text_crc", "start", "end", "repeated")).alias(
                "spans"
            )
        )
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    text_spans = F.filter("spans", lambda span: span["text_crc"] == F.col("text_crc"))
    return (
        texts.join(spans, "doc_id", "left")
        .select("*", _text_crc())
        .withColumn("spans", text_spans)
    )


def _find_anchor_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slab in map(_distinct_rows, iter_chunks(batches, "text")):
        words = _Words.of(slab["text"])
        if not len(positions := np.flatnonzero(words.window_starts(window))):
            continue
        first_hashes, second_hashes = words.names().T.copy()
        anchors = window_anchors(first_hashes, window)
        starts, ends = words.spans(positions, anchors[positions])
        anchor_hash, lengths = anchors[starts], ends - starts
        content_hash = _hash_spans(
            hash_ngrams(second_hashes, window)[positions], lengths
        )
        doc_ids = slab["doc_id"].to_numpy()[words.row[starts]]

        repeated = doc_ids > _min_per_hash(
            doc_ids, anchor_hash + content_hash, anchor_hash
        )
        content_differs = _min_per_hash(content_hash, anchor_hash) != ~_min_per_hash(
            ~content_hash, anchor_hash
        )
        is_earliest = doc_ids == _min_per_hash(doc_ids, anchor_hash)
        earliest = (
            values[is_earliest]
            for values in (starts, ends, anchor_hash, content_hash, content_differs)
        )
        yield _build_hashed_span_rows(slab, words, *earliest)
        for is_repeated, mask in (
            (True, repeated),
            (False, content_differs & ~repeated),
        ):
            yield _build_resolved_span_rows(
                slab, words, positions[np.repeat(mask, lengths)], is_repeated
            )


def _find_window_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates = (batch.filter(batch["spans"].is_valid()) for batch in batches)
    for slab in map(_distinct_rows, iter_chunks(candidates, "text")):
        words = _Words.of(slab["text"])
        repeated, ambiguous = (
            words.covered(slab["spans"], flag) for flag in (True, False)
        )
        positions = np.flatnonzero(ambiguous & words.window_starts(window))
        hash1, hash2 = hash_ngrams(words.names(), window)[positions].T
        doc_ids = slab["doc_id"].to_numpy()[words.row[positions]]
        is_earliest = doc_ids == _min_per_hash(doc_ids, hash1, hash2)
        repeated[positions[~is_earliest]] = True
        yield _build_hashed_span_rows(
            slab,
            words,
            positions[is_earliest],
            positions[is_earliest] + 1,
            hash1[is_earliest],
            hash2[is_earliest],
        )
        yield _build_resolved_span_rows(
            slab, words, np.flatnonzero(repeated), repeated=True
        )


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slab in iter_chunks(batches, "text"):
        words = _Words.of(slab["text"])
        is_removed = words.covered(slab["spans"], repeated=True, overhang=window - 1)
        remaining_offsets = lengths_to_offsets(~is_removed)[words.offsets]
        remaining_words = lists(remaining_offsets, words.spelling.filter(~is_removed))
        starts, ends = words.spans(np.flatnonzero(is_removed))
        spans = words.in_own_text(starts, ends)
        yield pa.record_batch(
            {
                "doc_id": slab["doc_id"],
                "text": pc.binary_join(remaining_words, b" ").view(pa.string()),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - remaining_offsets),
                "removed": lists(np.searchsorted(starts, words.offsets), spans),
            }
        )


def _distinct_rows(slab: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.column_stack([slab["doc_id"], slab["text_crc"]])
    return slab.take(np.unique(keys, axis=0, return_index=True)[1])


def _hash_spans(window_hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each span's window hashes, so spans with the same windows get the same hash."""
    return np.add.reduceat(window_hashes, lengths_to_offsets(lengths)[:-1])


def _min_per_hash(values: np.ndarray, *hash_keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value among the rows with the same hash keys."""
    order = np.argsort(hash_keys[0])
    is_first = changes(*(key[order] for key in hash_keys))
    minima = np.empty_like(values)
    minima[order] = np.minimum.reduceat(values[order], np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    return minima


def _build_hashed_span_rows(
    slab: pa.RecordBatch,
    words: _Words,
    starts: np.ndarray,
    ends: np.ndarray,
    hash1: np.ndarray,
    hash2: np.ndarray,
    ambiguous: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one row per text and hash pair, collecting any other occurrences in `echoes`."""
    rows = words.row[starts]
    order = np.argsort(hash1 + hash2 + rows.astype(np.uint64))
    is_first = changes(hash1[order], hash2[order], rows[order])
    first = order[is_first]
    duplicates = order[~is_first]
    duplicate_counts = np.diff(np.flatnonzero(is_first), append=len(order)) - 1
    duplicate_spans = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(duplicate_counts), pa.int32()),
        words.in_own_text(starts[duplicates], ends[duplicates]),
        mask=pa.array(duplicate_counts == 0),
    )
    hashes = pa.array(hash1.view(np.int64)), pa.array(
        hash2.view(np.int64), mask=ambiguous
    )
    return _rows(
        slab,
        words,
        starts[first],
        ends[first],
        *(h.take(first) for h in hashes),
        duplicate_spans,
    )


def _build_resolved_span_rows(
    slab: pa.RecordBatch, words: _Words, positions: np.ndarray, repeated: bool
) -> pa.RecordBatch:
    starts, ends = words.spans(positions)
    null_hashes = pa.nulls(len(starts), pa.int64())
    null_spans = pa.nulls(len(starts), pa.list_(words.in_own_text(starts, ends).type))
    hash2 = null_hashes.fill_null(0) if repeated else null_hashes
    return _rows(slab, words, starts, ends, null_hashes, hash2, null_spans)


def _rows(
    slab: pa.RecordBatch,
    words: _Words,
    starts: np.ndarray,
    ends: np.ndarray,
    *extra_cols: pa.Array,
) -> pa.RecordBatch:
    doc_keys = slab.select(["doc_id", "text_crc"]).take(words.row[starts])
    columns = [
        *doc_keys.columns,
        *words.in_own_text(starts, ends).flatten(),
        *extra_cols,
    ]
    return pa.record_batch(
        columns, "doc_id text_crc start end name second_name echoes".split()
    )
