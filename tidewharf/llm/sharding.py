"""Partition a corpus into shards of equal byte size, clustered by document metadata.

The shards are the leaves of a k-d tree. All nodes of a level are split at once, each at the
byte-weighted median of its widest dimension, so 4,096 shards take twelve passes over the metadata
and none over the texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidewharf.llm.columns import (
    deduplicate_documents,
    div,
    document_key,
    empty_if_null,
)
from tidewharf.llm.ordering import with_exclusive_running_totals
from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.sources.scratch import materialize

# To limit skew, duplicates of a text may be split across shards if their total size exceeds the
# largest document by more than this fraction of a shard.
MAX_GROUP_FRACTION = 0.1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Assign each row to a shard, returning its `key`, `size`, `text_crc32`, `shard` and `slot`.

    Pass either the number of `shards` or the `target_bytes` per shard. A row's size is the UTF-8
    byte length of its text plus 1, and null text is treated as empty. `slot` is the zero-based row
    number within a shard, ordered by id; duplicate rows each get their own slot.

    A dimension's width is its range if numeric and its cardinality otherwise, both relative to the
    whole corpus. Nulls sort first, ties go to the earlier dimension, and rows with equal metadata
    are ordered by text hash. Duplicate texts are co-located, using the metadata of the smallest id.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or positive target bytes"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    cols = (F.col(dim) if isinstance(dim, str) else dim for dim in dimensions)
    text = empty_if_null("text").cast("binary")
    metadata = materialize(
        docs.select(
            document_key(),
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.struct(
                "doc_id", *(col.alias(axis) for col, axis in zip(cols, axes))
            ).alias("point"),
        )
    )
    total_bytes, max_size = (
        size or 1 for size in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    shards = shards or -(-total_bytes // target_bytes)

    members = materialize(
        _with_placement_units(
            metadata, max_size + MAX_GROUP_FRACTION * total_bytes / shards
        )
    )
    units = members.groupBy("unit").agg(
        F.sum("size").alias("bytes"), F.min("point").alias("point")
    )
    unit_shards = _assign_leaf_shards(
        units.select("unit", "bytes", *(f"point.{a}" for a in axes)), axes, shards
    )
    assignments = materialize(
        join_dimension(members, unit_shards, "unit").drop("unit", "point")
    )
    return with_exclusive_running_totals(assignments, ["shard"], ["key"], slot=F.lit(1))


def join_shard_assignments(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join documents to their `shard` and `slot` from `assign_shards`."""
    unique_docs = deduplicate_documents(docs.drop("shard", "slot"))
    return join_dimension(assignments, unique_docs, "key", "inner").select(
        "row.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write a new directory with one Parquet file per shard, sorted by slot."""
    sharded_docs = join_shard_assignments(docs, assignments).repartition("shard")
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _with_placement_units(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add a `unit` key that co-locates duplicate texts, splitting oversized groups by id."""
    df = df.withColumn("text_hash", F.col("key.text_hash"))
    group_sizes = df.groupBy("text_hash").agg(F.sum("size").alias("parted_bytes"))
    split_id = F.when(F.col("parted_bytes").isNotNull(), F.col("key.doc_id")).alias(
        "doc_id"
    )
    return (
        join_dimension(
            df, group_sizes.filter(F.col("parted_bytes") > max_group_bytes), "text_hash"
        )
        .withColumn("unit", F.struct("text_hash", split_id))
        .drop("text_hash", "parted_bytes")
    )


def _assign_leaf_shards(units: DataFrame, axes: list[str], shards: int) -> DataFrame:
    """Map each `unit` to a `shard`. A tree node is stored as its first shard and its leaf count."""
    units = materialize(units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
    spreads = [_estimate_axis_spread(units, axis) for axis in axes]
    global_spreads = units.agg(F.count("*"), *spreads).first()[1:]
    widths = [
        F.try_divide(spread, F.lit(total))
        for spread, total in zip(spreads, global_spreads)
    ]
    for _ in range((shards - 1).bit_length()):
        units = materialize(_split_nodes(units, axes, widths, shards))
    return units.select("unit", "shard")


def _estimate_axis_spread(units: DataFrame, axis: str) -> Column:
    if isinstance(units.schema[axis].dataType, NumericType):
        value = F.col(axis).cast("double")
        finite = F.when(F.abs(value) < float("inf"), value)
        return F.max(finite) - F.min(finite)
    return F.approx_count_distinct(F.xxhash64(axis)) - 1


def _split_nodes(
    units: DataFrame, axes: list[str], widths: list[Column], shards: int
) -> DataFrame:
    """Assign each unit to a child node, dividing bytes in proportion to the children's leaves."""
    width_array = F.array(*(F.zeroifnull(width) for width in widths), F.lit(0.0))
    nodes = units.groupBy("shard").agg(
        F.sum("bytes").alias("node_bytes"),
        (F.array_position(width_array, F.array_max(width_array)) - 1).alias("widest"),
    )
    sort_keys = {
        f"along_{axis}": F.when(F.col("widest") == i, F.col(axis))
        for i, axis in enumerate(axes)
    }
    running_totals = with_exclusive_running_totals(
        units.join(broadcast_if_small(nodes, shards), "shard").withColumns(sort_keys),
        ["shard"],
        [*sort_keys, "unit"],
        bytes_before=F.col("bytes"),
    )
    left_leaves = div(F.col("leaves"), 2).cast("int")
    midpoint = F.col("bytes_before") + F.col("bytes") / 2
    goes_left = midpoint / F.col("node_bytes") < left_leaves / F.col("leaves")
    child_cols = {
        "shard": F.col("shard") + F.when(goes_left, 0).otherwise(left_leaves),
        "leaves": F.when(goes_left, left_leaves).otherwise(
            F.col("leaves") - left_leaves
        ),
    }
    return running_totals.withColumns(child_cols).select(*units.columns)
