"""Joins that stay parallel when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.sources.scratch import checkpoint, write_and_count

BROADCAST_ROW_LIMIT = 500_000


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `dimension` so that Spark's skew join optimisation can split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A dimension that was just grouped
    by the key breaks the first condition, and a downstream grouping by the key breaks the second.
    Joining on the key and its hash matches the same rows and gives the join its own shuffles.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_types = {key: df.schema[key].dataType.simpleString() for key in join_keys}
    key_hash = F.hash(
        *(F.expr(f"try_cast(`{key}` AS {dtype})") for key, dtype in key_types.items())
    )
    return (
        df.withColumn("_key_hash", key_hash)
        .join(
            dimension.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
        )
        .drop("_key_hash")
    )


def broadcast_if_small(
    df: DataFrame, row_count: int | None = None, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `limit` rows.

    Spark estimates a filtered table's size from its files, so without the hint it would start
    shuffling the large side of a join before finding that only a few rows pass the filter.
    """
    if row_count is None:
        row_count = df.count()
    return F.broadcast(df) if row_count <= limit else df


def filter_new_rows(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose unique `key` is not in `existing`. Optimised for wide rows.

    The anti join runs on the keys alone. If few are new, as in most incremental loads, they are
    broadcast so that the wide rows are filtered during the scan and never shuffled.
    """
    existing = existing.select(key)
    if existing.isEmpty():
        return df
    new_keys = df.select(key).join(existing, key, "left_anti")
    return df.join(
        broadcast_if_small(*write_and_count(checkpoint, new_keys)), key, "left_semi"
    )


def decode(
    df: DataFrame, codes: DataFrame, code_set: str, code_col: str, **output_cols: str
) -> DataFrame:
    """Look up `code_col` in a code set and add the lookup columns given as `new_name="column"`."""
    lookup = codes.filter(F.col("code_set") == code_set).selectExpr(
        "code AS _code",
        *(f"{column} AS {alias}" for alias, column in output_cols.items()),
    )
    return df.join(lookup, F.expr(f"{code_col} = _code"), "left").drop("_code")
