"""Materialize the narrow intermediate tables used by the corpus operators."""

from pyspark.sql import DataFrame

from tidewharf.sources.scratch import materialize

_FILES_PER_CORE = 3


def store_narrow(rows: DataFrame) -> DataFrame:
    """Materialize rows without text to shared scratch storage, coalesced to a few files per core.

    The session's partitions are sized for text data, so each would otherwise write a tiny file.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(rows.coalesce(_FILES_PER_CORE * cores))
