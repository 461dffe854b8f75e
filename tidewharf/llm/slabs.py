"""Vectorized text processing within a task, in chunks (slabs) of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewharf.llm.columns import exactly, empty_if_null

CHUNK_BYTES = 1 << 20
# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


class Bytes(NamedTuple):
    """Texts in a flat buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bytes":
        filled = texts.cast(pa.binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(filled) + 1, 4 * filled.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def words(self) -> tuple["Bytes", np.ndarray]:
        """Split on ASCII whitespace. Return the words and each text's offset into them."""
        words, starts = self.stretches(
            (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        )
        return words, np.searchsorted(starts, self.offsets)

    def stretches(self, mask: np.ndarray) -> tuple["Bytes", np.ndarray]:
        """Return each text's maximal runs of bytes selected by `mask`, and their start offsets."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Bytes(self.data[mask], lengths_to_offsets(ends - starts)), starts


class CharacterClasses:
    """Map code points to class ids; 0 unless a letter, a number or in `chars_by_class`."""

    def __init__(self, letter: int, number: int, chars_by_class: Mapping[int, str]):
        is_letter, is_number = _letter_and_number_masks()
        table = np.select([is_letter, is_number], [letter, number]).astype(np.uint8)
        for class_id, characters in chars_by_class.items():
            table[list(map(ord, characters))] = class_id
        # Run-length encode the table, since it is serialized with every task.
        starts = np.flatnonzero(changes(table))
        self._kinds = table[starts]
        self._lengths = np.diff(starts, append=len(table))

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. `data` must be valid UTF-8."""
        table = np.repeat(self._kinds, self._lengths)
        classes = table.take(data)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_offsets] >= 0xE0).astype(np.int8)
            + (data[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = (data[starts] & (0x7F >> width)).astype(np.int32)
            for i in range(1, width):
                code_points = code_points << 6 | data[starts + i] & 0x3F
            for i in range(width):
                classes[starts + i] = table[code_points]
        return classes


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `limit` bytes or list elements in `column`; rows are never split."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(changes(offsets // limit)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and nulls with an empty string."""
    return F.make_valid_utf8(empty_if_null(text))


def with_chunk_results(
    df: DataFrame,
    input_col: Column,
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    replacing: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `result_ddl` by applying `compute` to each chunk of texts or lists."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_df = df.drop(*result_schema.names, *replacing)
    output_names = [*passthrough_df.columns, *result_schema.names]

    def add_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 0):
            values, *passthrough_cols = chunk.columns
            yield pa.record_batch([*passthrough_cols, *compute(values)], output_names)

    columns = [input_col, *map(exactly, passthrough_df.columns)]
    aliased_df = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    return aliased_df.mapInArrow(
        add_results, StructType([*passthrough_df.schema, *result_schema])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return differs


def lists(offsets: np.ndarray, items: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _letter_and_number_masks() -> tuple[np.ndarray, np.ndarray]:
    """Return code point masks for Unicode categories L and N, using Arrow's newer tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    characters = Bytes(data, np.append(starts, len(data))).to_arrow(pa.string())
    return tuple(
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
