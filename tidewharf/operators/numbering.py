"""Distributed row numbers, batches, tiles and running maxima over a global sort order.

A window without a partition key moves the whole table into one task. These operators instead
range-partition the rows into ordered slices. Each slice is processed independently using a prefix
aggregate of the preceding slices, so only one row per slice is ever collected or broadcast.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.sources.scratch import checkpoint

SLICE_COL = "_slice"
_LOCAL_ROW_NUMBER_COL = "_place"
_PREFIX_AGG_COL = "_carried"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


class CountedDataFrame(NamedTuple):
    rows: DataFrame
    row_count: int


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `SLICE_COL`, assigning rows to similarly sized slices that follow the sort order.

    Range boundaries are sampled, so the result is checkpointed: recomputing it after an executor
    loss could move rows between slices. The input partition id breaks ties, so even a very large
    group of rows with equal sort keys can span several slices.
    """
    return _range_partition_and_sort(df, order_by).drop(_LOCAL_ROW_NUMBER_COL)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> CountedDataFrame:
    """Add consecutive row numbers starting at 1, in ascending order with nulls first."""
    sliced, row_count = _add_prefix_aggregate(
        _range_partition_and_sort(df, order_by), F.count("*"), operator.add
    )
    row_number = (
        F.coalesce(_PREFIX_AGG_COL, F.lit(0)) + F.col(_LOCAL_ROW_NUMBER_COL) + 1
    )
    return CountedDataFrame(
        sliced.select(*df.columns, row_number.alias(output_col)), row_count
    )


def add_preceding_max(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> CountedDataFrame:
    """Add the maximum of `value_col` over all preceding rows, or null if there is none."""
    sliced, row_count = _add_prefix_aggregate(
        assign_range_slices(df, order_by), F.max(value_col), max
    )
    preceding_window = (
        Window.partitionBy(SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = F.greatest(F.max(value_col).over(preceding_window), _PREFIX_AGG_COL)
    return CountedDataFrame(
        sliced.select(*df.columns, preceding_max.alias(output_col)), row_count
    )


def batch_number(row_number: Column, batch_size: int) -> Column:
    """Return a row's 1-based batch number for batches of `batch_size` rows."""
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one row, not {batch_size}")
    return F.call_function("div", row_number - 1, F.lit(batch_size)) + 1


def position_in_batch(row_number: Column, batch_size: int) -> Column:
    """Return a row's 1-based position within its batch."""
    return (row_number - 1) % batch_size + 1


def batch_count(row_count: int, batch_size: int) -> int:
    return (row_count + batch_size - 1) // batch_size


def tile_number(row_number: Column, row_count: int, num_tiles: int) -> Column:
    """Return a row's tile, like `ntile`: sizes differ by at most one, with larger tiles first."""
    tile_size, num_large_tiles = divmod(row_count, num_tiles)
    large_tile_rows = num_large_tiles * (tile_size + 1)
    return F.when(
        row_number <= large_tile_rows, batch_number(row_number, tile_size + 1)
    ).otherwise(
        num_large_tiles + batch_number(row_number - large_tile_rows, max(tile_size, 1))
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return checkpoint(
        df.withColumn("_reader", F.spark_partition_id())
        .repartitionByRange(*order_by, "_reader")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias(SLICE_COL),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias(_LOCAL_ROW_NUMBER_COL),
        )
    )


def _add_prefix_aggregate(
    sliced: DataFrame, agg_expr: Column, combine: Callable
) -> CountedDataFrame:
    """Add an exclusive prefix aggregate: `agg_expr` of each earlier slice, reduced by `combine`."""
    slice_aggs = sliced.groupBy(SLICE_COL).agg(
        agg_expr.alias(_PREFIX_AGG_COL), F.count("*").alias("size")
    )
    summary = slice_aggs.toArrow().sort_by(SLICE_COL)
    prefixes, acc = [], None
    for value in summary[_PREFIX_AGG_COL].to_pylist():
        prefixes.append(acc)
        if value is not None:
            acc = value if acc is None else combine(acc, value)
    prefix_aggs = sliced.sparkSession.createDataFrame(
        pa.table(
            {
                SLICE_COL: summary[SLICE_COL],
                _PREFIX_AGG_COL: pa.array(prefixes, summary[_PREFIX_AGG_COL].type),
            }
        ),
        slice_aggs.drop("size").schema.toNullable(),
    )
    return CountedDataFrame(
        sliced.join(F.broadcast(prefix_aggs), SLICE_COL),
        sum(summary["size"].to_pylist()),
    )
