"""Parse and ingest delimited channel files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.delimited import BACKSLASH_ESCAPES, split_fields, split_records
from tidewharf.functions.text import null_if_empty
from tidewharf.run import Run
from tidewharf.sources.folders import Folder
from tidewharf.sources.landing import (
    LOADED,
    filter_files_by_folder,
    loaded,
    read_delimited_tree,
)
from tidewharf.sources.table import Table

# Channel file columns, in file order. All are strings.
CHANNEL_COLUMNS = (
    "channel_id",
    "channel_desc",
    "channel_class",
    "channel_class_id",
    "channel_total",
    "channel_total_id",
)
RAGGED = "ragged"


def parse_channel_records(files_df: DataFrame) -> DataFrame:
    """Parse one row per data record, keeping any with the wrong field count in `ragged_record`."""
    records_df = (
        filter_files_by_folder(files_df, "channels")
        .select(
            "file_path",
            F.posexplode(split_records(F.col("content"), BACKSLASH_ESCAPES)).alias(
                "nbr", "record"
            ),
        )
        .filter(F.col("nbr") > 0)
        .withColumn("fields", split_fields(F.col("record"), BACKSLASH_ESCAPES))
    )
    fields = {
        name: F.get("fields", index) for index, name in enumerate(CHANNEL_COLUMNS)
    }
    ragged_record = F.when(F.size("fields") != len(CHANNEL_COLUMNS), F.col("record"))
    return records_df.withColumns({**fields, "ragged_record": ragged_record})


def channel_table(run: Run) -> Table:
    """Return the channel table, with loaded and quarantined records in separate partitions."""
    return run.table("channels", partition_by=("outcome",))


def land_channels(run: Run, files_df: DataFrame) -> DataFrame:
    """Overwrite the channel table and return the loaded records read back from it."""
    return _overwrite_channel_table(run, parse_channel_records(files_df))


def land_channel_folder(run: Run, landing_dir: str) -> DataFrame:
    """Overwrite the channel table from a landing folder. Supports files of any size."""
    landing_folder = Folder(run.spark, landing_dir)
    return _overwrite_channel_table(
        run, read_delimited_tree(landing_folder, "channels", CHANNEL_COLUMNS)
    )


def _overwrite_channel_table(run: Run, records_df: DataFrame) -> DataFrame:
    is_valid = F.col("ragged_record").isNull()
    output_df = records_df.select(
        "file_path",
        *(
            F.when(is_valid, null_if_empty(name)).alias(name)
            for name in CHANNEL_COLUMNS
        ),
        "ragged_record",
        F.when(is_valid, LOADED).otherwise(RAGGED).alias("outcome"),
    )
    return loaded(channel_table(run).replace(output_df)).drop("ragged_record")
