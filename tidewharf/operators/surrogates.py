"""Surrogate key generation for new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def generate_ids_above(max_id: int | None) -> Column:
    """Generate unique positive ids above `max_id` without a shuffle. The ids may have gaps.

    Each partition uses its own id range. Ids are non-deterministic until written, so add the column
    as the last step before a write and read the ids back from the output.
    """
    return F.monotonically_increasing_id() + F.lit(max(max_id or 0, 0) + 1)


def generate_surrogate_ids(existing: DataFrame, id_col: str) -> Column:
    """Generate ids above the maximum `id_col` value in `existing`."""
    return generate_ids_above(existing.agg(F.max(id_col)).first()[0])
