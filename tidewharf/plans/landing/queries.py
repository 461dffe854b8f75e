"""Ad hoc runs of the landing jobs."""

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.landing.channels import land_channels
from tidewharf.run import Run


def channel_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all channel files to Snappy-compressed Parquet and read back the loaded records."""
    run = Run.scratch(spark, data_dir)
    return land_channels(run, run.inputs["landed_files"])
