"""Near-duplicate detection for embeddings using a pivot-permutation index.

Close vectors rank a fixed set of pivots in nearly the same order (Chávez, Figueroa and Navarro,
2008). Each distinct vector uses its nearest pivots as a signature and is added to one posting list
per combination of a few of its top-ranked pivots. Members of a list whose signatures overlap enough
are candidate pairs, which are verified by cosine similarity.

Pairs exist only inside a task, which emits a link count and one edge per vector. Long posting lists
are split into parts, and each pair of parts is compared in a separate tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.clusters import with_component_id
from tidewharf.llm.columns import ceil_div
from tidewharf.llm.slabs import changes, lists, lengths_to_offsets, parent_indices
from tidewharf.operators.graphs import local_connected_components
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import materialize

MIN_COSINE = 0.95

_TILE_KEYS = ("list", "low_part", "high_part")
_ROWS_PER_BLOCK = 512
_ROWS_PER_COMPARISON = 64


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots come from a hash-based sample of at most `pivots` distinct vectors. A vector's signature
    is its `described_by` nearest pivots, and it is indexed under every combination of `list_pivots`
    of its `posted_under` nearest. Candidate pairs share at least `min_shared` signature pivots.

    The defaults give about 97% recall at a cosine of 0.95, with 2 million posting lists. For
    billions of vectors use `pivots=8192, posted_under=9, list_pivots=3`. `part_rows`, the part size
    for splitting long lists, affects the execution plan but not the result.
    """

    pivots: int = 2048
    described_by: int = 16
    posted_under: int = 6
    list_pivots: int = 2
    min_shared: int = 6
    part_rows: int = 400

    def __post_init__(self):
        if not 1 <= self.list_pivots <= self.posted_under <= self.described_by:
            raise ValueError("needs 1 <= list_pivots <= posted_under <= described_by")


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    The input needs `vec_id` and `embedding`. Vectors are linked if their cosine similarity, in
    double precision, is at least `min_cosine`. The index can miss links but has no false positives,
    and identical vectors are always linked. `component_id` is the minimum id in the connected
    component, and `kept` is true for rows with that id.

    Rows with a null id are never linked, nor are vectors that are null, empty or zero, or contain a
    null or non-finite element. Vectors of different dimensions are never linked to each other.
    Duplicate rows count as separate vectors.
    """
    valid_embedding = F.when(
        F.col("vec_id").isNotNull() & _is_finite_nonzero("embedding"),
        F.col("embedding"),
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), valid_embedding.alias("embedding")
    )
    distinct_vectors = materialize(
        rows.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    pivots = choose_pivots(distinct_vectors, index.pivots, min_cosine)
    compute_signatures = partial(_nearest_pivots, pivots, index.described_by)
    signatures = materialize(
        distinct_vectors.mapInArrow(
            compute_signatures, "first_id long, nearest array<int>"
        )
    )
    links = materialize(
        _build_tiles(distinct_vectors, signatures, index).mapInArrow(
            partial(_find_links, index, min_cosine),
            "first_id long, n_links long, centre long",
        )
    )
    edges = (
        links.selectExpr("first_id AS src", "centre AS dst")
        .filter("src != dst")
        .distinct()
    )
    link_counts = links.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    clusters = with_component_id(distinct_vectors, "first_id", "first_id", edges)
    component_id = F.coalesce("component_id", "vec_id")
    return join_dimension(
        rows, clusters.join(link_counts, "first_id", "left"), "embedding"
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_link_recall(
    vectors: DataFrame,
    clusters: DataFrame,
    min_cosine: float = MIN_COSINE,
    sample_size: int = 2000,
) -> float | None:
    """Estimate the link recall of `cluster_embeddings` against a brute-force search.

    Compares a hash-based sample of at most `sample_size` vectors with all rows, block by block.
    Returns None if the sample has no true links. Vectors must have equal dimensions and unique ids.
    """
    valid_vectors = vectors.filter(_is_finite_nonzero("embedding")).select(
        "vec_id", "embedding"
    )
    sample_ids = (
        valid_vectors.select("vec_id")
        .orderBy(F.hash("vec_id"), "vec_id")
        .limit(sample_size)
    )
    sample = (
        valid_vectors.join(F.broadcast(sample_ids), "vec_id")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    unit_vectors = _normalize_vectors(sample)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            match_count = np.count_nonzero(
                _normalize_vectors(block["embedding"]) @ unit_vectors.T >= min_cosine
            )
            yield pa.record_batch({"matches": [match_count]})

    match_count = (
        valid_vectors.mapInArrow(count_matches, "matches long")
        .agg(F.sum("matches"))
        .first()[0]
    )
    found_links = (
        clusters.join(F.broadcast(sample_ids), "vec_id")
        .agg(F.sum("n_links"))
        .first()[0]
    )
    true_links = (match_count or 0) - len(sample)
    return found_links / true_links if true_links else None


def choose_pivots(
    distinct_vectors: DataFrame, count: int, min_cosine: float
) -> np.ndarray:
    """Select unit-length pivots from `count` sampled rows, no two within twice the link threshold angle.

    Pivots from the same near-duplicate cluster would be ranked by noise, splitting that cluster.
    Vectors that all lie in a narrow cone yield few pivots and long posting lists: centre them first.
    """
    sample_ids = (
        distinct_vectors.orderBy(F.xxhash64("first_id"), "first_id")
        .limit(count)
        .select("first_id")
    )
    sample = (
        distinct_vectors.join(F.broadcast(sample_ids), "first_id")
        .toArrow()
        .sort_by("first_id")
    )
    unit_vectors = _normalize_vectors(sample["embedding"].combine_chunks())
    is_pivot = np.ones(len(unit_vectors), bool)
    for i, vector in enumerate(unit_vectors):
        if is_pivot[i]:
            is_pivot[i + 1 :] &= (
                unit_vectors[i + 1 :] @ vector < 2 * max(min_cosine, 0) ** 2 - 1
            )
    return unit_vectors[is_pivot]


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector_col, lambda value: value != 0)


def _nearest_pivots(
    pivots: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's `count` nearest pivots in order, padded with shared dummy pivots if needed."""
    for batch in _split_batches(batches):
        unit_vectors = _normalize_vectors(batch["embedding"])
        dim = min(unit_vectors.shape[1], pivots.shape[1])
        dummy_distances = np.broadcast_to(2.0 + np.arange(count), (len(batch), count))
        distances = np.hstack(
            [-(unit_vectors[:, :dim] @ pivots[:, :dim].T), dummy_distances]
        )
        top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, top_k, 1), axis=1)
        nearest = np.int32(np.take_along_axis(top_k, order, 1)).ravel()
        signatures = lists(np.arange(len(batch) + 1) * count, nearest)
        yield pa.record_batch({"first_id": batch["first_id"], "nearest": signatures})


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch.slice(start, _ROWS_PER_BLOCK)


def _build_tiles(
    distinct_vectors: DataFrame, signatures: DataFrame, index: PivotIndex
) -> DataFrame:
    """Join posting lists of two or more members to their vectors, then partition and sort by tile."""
    list_keys = (
        F.sort_array(F.array(*(F.col("nearest")[rank] for rank in ranks)))
        for ranks in combinations(range(index.posted_under), index.list_pivots)
    )
    postings = signatures.select(
        "first_id", F.explode(F.array(*list_keys)).alias("list")
    )
    list_sizes = postings.groupBy("list").count().filter(F.col("count") > 1)
    part_counts = list_sizes.select(
        "list", ceil_div(F.col("count"), index.part_rows).alias("parts")
    )
    memberships = (
        join_dimension(postings, part_counts, "list", "inner")
        .groupBy("first_id")
        .agg(F.collect_list(F.struct("list", "parts")).alias("lists"))
    )
    return (
        distinct_vectors.join(signatures, "first_id")
        .join(memberships, "first_id")
        .select("first_id", "copies", "embedding", "nearest", F.inline("lists"))
        .withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
        .drop("parts", "other")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _find_links(
    index: PivotIndex, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component representative of each linked vector in a tile."""
    for batch, tile_ids in _rebatch_by_tile(batches):
        left, right = _find_candidate_pairs(batch, tile_ids, index)
        if not len(left):
            continue
        unit_vectors = _normalize_vectors(batch["embedding"])
        dims = batch["embedding"].value_lengths().to_numpy()
        is_linked = ((unit_vectors @ unit_vectors.T)[left, right] >= min_cosine) & (
            dims[left] == dims[right]
        )
        if is_linked.any():
            left, right = left[is_linked], right[is_linked]
            ids = batch["first_id"].to_numpy()
            copy_counts = batch["copies"].to_numpy()
            n_links = np.zeros(len(batch), np.int64)
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
            representative_ids = ids[
                local_connected_components(len(batch), left, right)
            ]
            links = pa.record_batch(
                {"first_id": ids, "n_links": n_links, "centre": representative_ids}
            )
            yield links.filter(n_links > 0)


def _find_candidate_pairs(
    batch: pa.RecordBatch, tile_ids: np.ndarray, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that share enough pivots and are not covered by an earlier list or tile."""
    part_ids = batch["part"].to_numpy()
    is_diagonal_tile = batch["low_part"].to_numpy() == batch["high_part"].to_numpy()
    is_candidate = np.triu(tile_ids[:, None] == tile_ids, 1) & (
        is_diagonal_tile | (part_ids[:, None] != part_ids)
    )
    signatures = _to_matrix(batch["nearest"])
    list_keys = _to_matrix(batch["list"])
    is_candidate &= (
        _count_shared_pivots(signatures, np.ones(signatures.shape, bool))
        >= index.min_shared
    )
    # Deduplicate pairs across lists: assign each to the shared list with the lowest pivot ids.
    top_pivots = signatures[:, : index.posted_under]
    is_lower = (top_pivots < list_keys[:, -1:]) & (
        top_pivots[:, :, None] != list_keys[:, None, :]
    ).all(axis=2)
    return np.nonzero(is_candidate & (_count_shared_pivots(top_pivots, is_lower) == 0))


def _count_shared_pivots(pivots: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the pivot ids shared by each pair of rows, using only entries selected by `mask`."""
    unique_pivots, columns = np.unique(pivots[mask], return_inverse=True)
    incidence = np.zeros((len(pivots), len(unique_pivots)), np.float32)
    incidence[np.nonzero(mask)[0], columns] = 1
    return incidence @ incidence.T


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into one batch."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder[0], batch])
        is_tile_start = changes(
            *_to_matrix(rows["list"]).T,
            *(rows[name].to_numpy() for name in _TILE_KEYS[1:])
        )
        tile_ids = np.cumsum(is_tile_start)
        tile_starts = np.flatnonzero(is_tile_start)
        boundaries = tile_starts[changes(tile_starts // _ROWS_PER_COMPARISON)]
        for start, end in pairwise(boundaries):
            yield rows[start:end], tile_ids[start:end]
        remainder = rows[boundaries[-1] :], tile_ids[boundaries[-1] :]
    if remainder is not None:
        yield remainder


def _to_matrix(equal_length_lists: pa.ListArray) -> np.ndarray:
    return equal_length_lists.flatten().to_numpy().reshape(len(equal_length_lists), -1)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as L2-normalized matrix rows, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    row_indices = parent_indices(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[row_indices, np.arange(len(row_indices)) - offsets[row_indices]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
