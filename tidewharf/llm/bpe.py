"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

import base64
import heapq
import sys
from array import array
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.pretokens import PreTokenizer
from tidewharf.llm.slabs import (
    Bytes,
    lists,
    lengths_to_offsets,
    parent_indices,
    sanitize_utf8,
    with_chunk_results,
)

PRETOKEN_CACHE_SIZE = 500_000

_LONG_PRETOKEN_BYTES = 64
_UNMERGEABLE_RANK = sys.maxsize


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a local `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class Tokenizer:
    """BPE tokenizer for Arrow chunks. A token's rank is its ID, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._splitter = PreTokenizer()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text.

        Each distinct pre-token is merged at most once per chunk, and most are cache hits.
        """
        text = Bytes.of(texts)
        starts = self._splitter.piece_offsets(text)
        pretokens = Bytes(text.data, starts).to_arrow().dictionary_encode()
        if len(self._cache) > PRETOKEN_CACHE_SIZE:
            self._cache.clear()
        get_cached = self._cache.get
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        merged = [
            get_cached(pretoken) or self._merged(pretoken) for pretoken in distinct
        ]
        packed = Bytes.of(pa.array(merged, pa.binary()))
        ids = lists(packed.offsets // 4, packed.data.view(np.int32)).take(
            pretokens.indices
        )
        return lists(
            ids.offsets.to_numpy()[np.searchsorted(starts, text.offsets)], ids.values
        )

    def byte_offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        tokens, row_offsets = self._spelled(ids)
        return lists(
            row_offsets,
            tokens.offsets[:-1]
            - tokens.offsets[row_offsets][parent_indices(row_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens, row_offsets = self._spelled(ids)
        return Bytes(tokens.data, tokens.offsets[row_offsets]).to_arrow()

    def _spelled(self, ids: pa.ListArray) -> tuple[Bytes, np.ndarray]:
        """Return the flattened token bytes and the index of each row's first token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        tokens = self._tokens.take(masked_ids).fill_null(
            "\N{REPLACEMENT CHARACTER}".encode()
        )
        return Bytes.of(tokens), lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )

    def _merged(self, pretoken: bytes) -> bytes:
        """Encode a pre-token and return its token IDs packed as 32-bit integers."""
        if pretoken in self._ranks:
            tokens = [pretoken]
        elif len(pretoken) > _LONG_PRETOKEN_BYTES:
            return array(
                "i", map(self._ranks.get, _merge_long(pretoken, self._ranks))
            ).tobytes()
        else:
            tokens = _merge_short(pretoken, self._ranks)
        packed = self._cache[pretoken] = array(
            "i", map(self._ranks.get, tokens)
        ).tobytes()
        return packed


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Add `token_ids` for each `text`. Special tokens are plain text, and null yields no IDs.

    If `offsets` is set, `token_offsets` holds each token's starting UTF-8 byte offset. If `decoded`
    is set, the IDs are also decoded in the same pass, as `decode` would. Invalid UTF-8 bytes are
    read as U+FFFD.
    """
    derived_columns = {}
    if offsets:
        derived_columns["token_offsets array<int>"] = tokenizer.byte_offsets
    if decoded:
        derived_columns["decoded binary"] = tokenizer.decode

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, *(derive(ids) for derive in derived_columns.values())]

    result_schema = ", ".join(["token_ids array<int>", *derived_columns])
    return with_chunk_results(
        docs_df, sanitize_utf8("text"), result_schema, encode_chunk
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the `decoded` bytes of `token_ids`: empty for a null list, U+FFFD for an unknown ID."""
    ids = F.col("token_ids").cast("array<int>")
    return with_chunk_results(
        df, ids, "decoded binary", lambda chunk: [tokenizer.decode(chunk)]
    )


def _merge_short(pretoken: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair (leftmost on ties) until no pair is mergeable."""
    get_rank = ranks.get
    tokens = [pretoken[i : i + 1] for i in range(len(pretoken))]
    pair_ranks = [
        get_rank(left + right, _UNMERGEABLE_RANK) for left, right in pairwise(tokens)
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _UNMERGEABLE_RANK:
        i = pair_ranks.index(min_rank)
        tokens[i] += tokens.pop(i + 1)
        del pair_ranks[i]
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(tokens[i] + tokens[i + 1], _UNMERGEABLE_RANK)
        if i:
            pair_ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], _UNMERGEABLE_RANK)
    return tokens


def _merge_long(pretoken: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge like `_merge_short`, using a heap to avoid quadratic time on long pre-tokens."""
    end_by_start = {start: start + 1 for start in range(len(pretoken))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(pretoken[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(1, len(pretoken)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [pretoken[start:end] for start, end in end_by_start.items()]
