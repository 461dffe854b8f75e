"""Run-length encoding of consecutive rows that share a state within each key (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.operators.numbering import SLICE_COL, assign_range_slices
from tidewharf.sources.scratch import checkpoint, write_and_count

HOT_KEY_ROW_THRESHOLD = 50_000


def run_length_encode(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    state_col: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per run with `key`, a 1-based `run_nbr`, `row_count`, `start` and `next_start`.

    `start` is a struct of the run's first `order_by` values, which must be unique within the
    non-null key. `next_start` is the `start` of the key's next run. Keys with up to
    `hot_key_threshold` rows use a single window. Larger keys are split into ordered slices, and
    their runs are then merged across slice boundaries.
    """
    df = df.select(key, *order_by, F.col(state_col).alias("state"))
    hot_keys = (
        df.groupBy(key).count().filter(F.col("count") > hot_key_threshold).select(key)
    )
    hot_keys, hot_key_count = write_and_count(checkpoint, hot_keys)
    if not hot_key_count:
        return _encode_runs_per_group(df, [key], order_by).drop("state")

    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    regular_runs = _encode_runs_per_group(
        join_dimension(df, hot_keys, key, "left_anti"), [key], order_by
    )
    slices = assign_range_slices(
        join_dimension(df, hot_keys, key, "left_semi"), [key, *order_by]
    )
    hot_key_runs = _merge_runs_across_slices(
        _encode_runs_per_group(slices, [key, SLICE_COL], order_by), key
    )
    return regular_runs.drop("state").unionByName(hot_key_runs)


def _encode_runs_per_group(
    df: DataFrame, group_cols: list[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "place": F.row_number().over(window),
            "place_after_last": F.count("*").over(unbounded_window) + 1,
            "state_before": F.lag("state").over(window),
        }
    ).filter((F.col("place") == 1) | ~F.equal_null("state", "state_before"))
    next_run_position = F.coalesce(F.lead("place").over(window), "place_after_last")
    return run_starts.select(
        *group_cols,
        "state",
        F.row_number().over(window).cast("bigint").alias("run_nbr"),
        (next_run_position - F.col("place")).alias("row_count"),
        F.struct(*order_by).alias("start"),
        F.lead(F.struct(*order_by)).over(window).alias("next_start"),
    )


def _merge_runs_across_slices(runs: DataFrame, key: str) -> DataFrame:
    """Renumber runs across slices, merging runs that share a state at a slice boundary."""
    window = Window.partitionBy(key).orderBy(SLICE_COL)
    continues_prev_run = F.equal_null(
        "first_state", F.lag("last_state").over(window)
    ) & (F.row_number().over(window) > 1)
    slice_offsets = (
        runs.groupBy(key, SLICE_COL)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("state", "run_nbr").alias("first_state"),
            F.max_by("state", "run_nbr").alias("last_state"),
        )
        .withColumn("new_runs", F.col("runs") - continues_prev_run.cast("int"))
        .select(
            key,
            SLICE_COL,
            (F.sum("new_runs").over(window) - F.col("runs")).alias("offset"),
        )
    )
    partial_runs = join_dimension(
        runs, slice_offsets, [key, SLICE_COL], "inner"
    ).select(
        key, (F.col("offset") + F.col("run_nbr")).alias("run_nbr"), "row_count", "start"
    )
    next_starts = partial_runs.filter(F.col("run_nbr") > 1).select(
        key, (F.col("run_nbr") - 1).alias("run_nbr"), F.col("start").alias("next_start")
    )
    return (
        partial_runs.unionByName(next_starts, allowMissingColumns=True)
        .groupBy(key, "run_nbr")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("start").alias("start"),
            F.min("next_start").alias("next_start"),
        )
    )
