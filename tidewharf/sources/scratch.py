"""Persist intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.session import session_settings
from tidewharf.sources.folders import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a result has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, where it defaults to a folder in the application's
    working directory, which Spark deletes on exit.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_checkpoint_dir
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = f"file:{SparkFiles.getRootDirectory()}/checkpoints"
    if not current_checkpoint_dir:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(get_shared_folder(spark), f"tidewharf-{purpose}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet, enabling column pruning and accurate size statistics."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Write `rows` to a temporary staging table that is dropped when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


def write_and_count(
    write_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    condition: Column | None = None,
) -> tuple[DataFrame, int]:
    """Return `write_fn(rows)` and the row count, using an Observation to avoid a second job."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        write_fn(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
