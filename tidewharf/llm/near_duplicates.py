"""Detect near-duplicate documents using SimHash and the pigeonhole principle.

Two fingerprints within Hamming distance `max_distance` agree on one of `max_distance + 1` blocks.
Distinct fingerprints are joined on their blocks and verified, so exact duplicates share one row.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.llm import hamming
from tidewharf.llm.clusters import with_component_id
from tidewharf.llm.columns import deduplicate_documents, document_key
from tidewharf.llm.slabs import (
    Bytes,
    lists,
    parent_indices,
    iter_chunks,
    with_chunk_results,
)
from tidewharf.llm.steps import store_narrow
from tidewharf.operators.graphs import local_connected_components
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_EDGES_PER_CHUNK = 200_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = hamming.MAX_BUCKET_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id` per input row.

    A fingerprint has the bits that are set in over half of the XXH64 hashes of the text's shingles,
    after ASCII lowercasing. A text with fewer than `shingle_words` words is a single shingle.

    The component id is the smallest id in a connected component of similar fingerprints. Null and
    empty texts have the fingerprint 0 and are clustered normally. Rows with a null id are clustered
    too, but non-null ids take precedence. `max_bucket_rows` affects the plan, not the result.
    """
    clusters = _classes(docs, shingle_words, max_distance, max_bucket_rows)
    return clusters.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate cluster, the one with the smallest id."""
    clusters = _classes(docs, shingle_words, max_distance, hamming.MAX_BUCKET_ROWS)
    canonical_keys = (
        clusters.filter(F.col("key") == F.col("keeper")).select("key").distinct()
    )
    return (
        deduplicate_documents(docs)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _classes(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each row's document `key`, `fingerprint` and its cluster's canonical key, `keeper`."""
    hamming.check_radius(max_distance)
    keyed_docs = docs.select(document_key(), "text")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = materialize(
        with_chunk_results(
            keyed_docs,
            F.col("text"),
            "fingerprint bigint",
            fingerprint_fn,
            replacing=["text"],
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = store_narrow(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    block_masks = F.array(
        *map(hamming.mask_of, hamming.block_bit_ranges(max_distance + 1))
    )
    root_bucket = hamming.bucket(
        hamming.mask_of(), hamming.mask_of(), F.slice(block_masks, 1, 0)
    )
    buckets = hamming.block_buckets(F.col("fingerprint"), root_bucket, block_masks)
    postings = distinct_fingerprints.select(
        "fingerprint", F.explode(buckets).alias("bucket")
    )
    neighbours = hamming.find_neighbours_in_buckets(
        postings, max_distance, max_bucket_rows
    )
    edges = neighbours.mapInArrow(_spanning_edges, "src bigint, dst bigint")

    clusters = with_component_id(distinct_fingerprints, "fingerprint", "first", edges)
    canonical_keys = clusters.select(
        "fingerprint", F.col("component_id.key").alias("keeper")
    )
    return join_dimension(fingerprints, canonical_keys, "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    row_indices, hashes = _shingle_hashes(texts, shingle_words)
    # Building a byte histogram per text is much cheaper than unpacking every hash into bits.
    byte_values = np.arange(256, dtype=np.uint8)[:, None]
    votes_by_byte = np.unpackbits(byte_values, axis=1, bitorder="little") * 2.0 - 1
    votes = [
        np.bincount(row_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ votes_by_byte
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8")]


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle in `texts`."""
    words, offsets = Bytes.of(pc.ascii_lower(texts)).words()
    row_indices = parent_indices(offsets)
    positions = np.arange(offsets[-1])
    stops = np.minimum(positions + shingle_words, offsets[row_indices + 1])
    is_shingle = (stops - positions == shingle_words) | (
        positions == offsets[row_indices]
    )
    [joined_text] = pc.binary_join(
        lists(offsets[[0, -1]], words.to_arrow()), b" "
    ).to_pylist()
    word_starts = words.offsets + np.arange(len(words.offsets))
    starts = word_starts[positions[is_shingle]]
    ends = word_starts[stops[is_shingle]] - 1
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(joined_text[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return row_indices[is_shingle], np.array(hashes, "<u8")


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce neighbour lists to a spanning forest per chunk, at most one edge per fingerprint."""
    for chunk in iter_chunks(batches, "neighbours", _EDGES_PER_CHUNK):
        src = chunk["fingerprint"].take(pc.list_parent_indices(chunk["neighbours"]))
        endpoints = np.concatenate([src, chunk["neighbours"].flatten()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)
