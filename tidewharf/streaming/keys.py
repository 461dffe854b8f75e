"""Prefilter a large history table by a batch's keys without shuffling the table."""

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.joins import BROADCAST_ROW_LIMIT

MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class BatchKeys:
    """The values and summary statistics of one key column in a batch."""

    keys: DataFrame
    row_count: int
    has_null: bool
    least: Any
    greatest: Any

    @classmethod
    def of(cls, batch_df: DataFrame, *columns: str) -> list["BatchKeys"]:
        """Build a `BatchKeys` for each column, computing all statistics in a single pass."""
        stat_exprs = (
            F.struct(
                F.count("*"), F.count(name) < F.count("*"), F.min(name), F.max(name)
            )
            for name in columns
        )
        column_stats = zip(columns, batch_df.agg(*stat_exprs).first())
        return [cls(batch_df.select(name), *stats) for name, stats in column_stats]

    def in_range(self) -> Column:
        """Return a predicate matching keys between the batch's minimum and maximum, inclusive."""
        return self._key.between(
            self._literal(self.least), self._literal(self.greatest)
        )

    def narrow(self, history_df: DataFrame) -> DataFrame:
        """Return a superset of the `history_df` rows that match a batch key, including null.

        The key range, plus an IN list for small batches, is pushed down to the Parquet scan to skip
        data in files sorted by the key. Medium-sized batches also use a broadcast semi join to
        filter the remaining rows. These are only optimizations; the caller must still join.
        """
        key, predicate = self._key, self.in_range()
        if self.row_count <= MAX_LISTED_KEYS:
            predicate &= key.isin([self._literal(value) for value in self._listed])
        filtered_df = history_df.filter(
            predicate | key.isNull() if self.has_null else predicate
        )
        if MAX_LISTED_KEYS < self.row_count <= BROADCAST_ROW_LIMIT:
            keys_df = F.broadcast(self.keys.toDF("_key"))
            return filtered_df.join(keys_df, key.eqNullSafe(F.col("_key")), "left_semi")
        return filtered_df

    @property
    def _key(self) -> Column:
        return F.col(self.keys.columns[0])

    def _literal(self, value: Any) -> Column:
        """Build a key literal, casting from a string to avoid session time zone conversion."""
        return F.lit(None if value is None else str(value)).cast(
            self.keys.schema[0].dataType
        )

    @cached_property
    def _listed(self) -> set:
        return {row[0] for row in self.keys.dropna().collect()}
