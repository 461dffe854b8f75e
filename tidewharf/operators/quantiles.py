"""Exact quantiles for low-cardinality measures, such as durations in whole days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_discrete_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `row_count`, `mean` and the requested discrete `percentiles` for each group.

    A percentile is the smallest value whose cumulative frequency reaches that percentage. Only each
    group's histogram is sorted, so the cost of the sort does not depend on group size.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumns(
            {
                "_upto": F.sum("_rows").over(window.orderBy(value_col)),
                "_all": F.sum("_rows").over(window),
            }
        )
    )
    return histogram.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        (F.sum(F.col(value_col) * F.col("_rows")) / F.sum("_rows")).alias("mean"),
        *(
            F.min(
                F.when(
                    F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value_col)
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
