"""Deduplication, top-N and row replication that avoid moving a whole group into one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_BLOCK = 10_000
SURVIVORS_PER_TASK = 500_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Each task shuffles only one row per key."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Return the first `limit` of each group's distinct rows, with their rank in column `name`.

    Spark applies a small limit in every task before the shuffle; for larger limits, a salted pass
    does the same. If too many candidates could remain for one task, another pass reduces them.
    """

    def take_top_n(candidates: DataFrame, num_salts: int) -> DataFrame:
        salt = (
            [F.pmod(F.xxhash64(*order_by), F.lit(num_salts))] if num_salts > 1 else []
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(F.col(name) <= limit)

    num_partitions = _get_shuffle_partitions(rows)
    if limit > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = take_top_n(rows, num_salts=num_partitions)
    if limit * num_partitions > SURVIVORS_PER_TASK:
        rows = take_top_n(rows, num_salts=math.isqrt(num_partitions))
    return take_top_n(rows, num_salts=1)


def replicate_rows(
    rows: DataFrame, count_col: str, per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row the number of times given by `count_col`, which must be positive.

    To avoid skew, the copies are split into blocks that are repartitioned before being exploded.
    """
    blocks = rows.withColumn(
        count_col, F.explode(F.sequence(count_col, F.lit(1), F.lit(-per_block)))
    )
    block_size = F.least(count_col, F.lit(per_block)).cast("int")
    return (
        blocks.repartition(_get_shuffle_partitions(rows))
        .withColumn(count_col, F.explode(F.array_repeat(F.lit(True), block_size)))
        .drop(count_col)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
