"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.llm.steps import store_narrow


def with_exclusive_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **exprs: Column
) -> DataFrame:
    """For each `name=expr`, add a column that sums `expr` over the preceding rows of the group.

    A plain window would put a whole group into one task. Instead, rows are range partitioned, and
    a group that spans partitions carries its totals forward. Only the first group in a partition
    can continue from an earlier one, which limits the broadcast to one row per partition.

    Range boundaries are found by sampling, so `df` is computed twice and should be cheap.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    partitioned = store_narrow(
        df.withColumn("_reader", F.spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_reader")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            group_key.alias("_group"),
        )
    )
    frame = (Window.unboundedPreceding, -1)
    partition_window = (
        Window.partitionBy("_group").orderBy("_slice").rowsBetween(*frame)
    )
    row_window = (
        Window.partitionBy("_slice", "_group").orderBy(*order_by).rowsBetween(*frame)
    )
    partition_offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            "_slice",
            "_group",
            F.struct(
                *(F.sum(name).over(partition_window).alias(name) for name in exprs)
            ).alias("_carried"),
            F.count("*").over(partition_window).alias("_earlier_slices"),
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    totals = (
        (
            F.zeroifnull(F.sum(expr).over(row_window))
            + F.zeroifnull(f"_carried.{name}")
        ).alias(name)
        for name, expr in exprs.items()
    )
    joined = partitioned.join(
        F.broadcast(partition_offsets), ["_slice", "_group"], "left"
    )
    return joined.select(*df.columns, *totals)
