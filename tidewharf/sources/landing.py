"""Read landed files as (file_path, load_timestamp, content) rows and filter by load outcome."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.functions.times import as_utc
from tidewharf.sources.folders import Folder

# Landing tables are partitioned by outcome: either this value or a quarantine reason.
LOADED = "loaded"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_folder(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Recursively read UTF-8 files into a DataFrame with the landed_files schema.

    Paths are relative to `path`, and partition columns are not inferred from folder names such as
    `region=north`. As usual in Spark, names starting with a dot or an underscore are skipped. With
    `batch_bytes`, return a stream with batches of about that size; only streams skip empty files.
    """
    root = Folder(spark, path)
    reader = (
        spark.readStream.options(maxBytesPerTrigger=batch_bytes)
        if batch_bytes
        else spark.read
    )
    files_df = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    if not batch_bytes:
        files_df = files_df.unionByName(_list_empty_files(root))
    return files_df.select(
        _to_relative_path(F.col("path"), root).alias("file_path"),
        as_utc(F.col("modificationTime")).alias("load_timestamp"),
        F.col("content").cast("string").alias("content"),
    )


def read_delimited_tree(
    landing_root: Folder, folder_name: str, columns: Sequence[str]
) -> DataFrame:
    """Recursively read CSV files of any size under a top-level folder as string `columns`.

    Each file has a header and uses backslash escapes inside quotes. Rows include their `file_path`,
    and rows with the wrong number of fields keep the raw record in `ragged_record`.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, "ragged_record"))
    records_df = landing_root.spark.read.csv(
        (landing_root / folder_name).path,
        schema,
        header=True,
        escape="\\",
        multiLine=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord="ragged_record",
    )
    # Spark returns the path as a URI; escape literal plus signs so they are not decoded as spaces.
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return records_df.withColumn(
        "file_path", _to_relative_path(decoded_path, landing_root)
    )


def filter_files_by_folder(files_df: DataFrame, folder_name: str) -> DataFrame:
    """Return the files under a top-level folder, including its subfolders."""
    return files_df.filter(F.col("file_path").startswith(f"{folder_name}/"))


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def loaded(df: DataFrame) -> DataFrame:
    """Return the successfully loaded rows of a landing table, without the `outcome` column."""
    return df.filter(F.col("outcome") == LOADED).drop("outcome")


def get_quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the rows quarantined by a landing job, with the reason in `outcome`."""
    return df.filter(F.col("outcome") != LOADED)


def _list_empty_files(root: Folder) -> DataFrame:
    """List empty files, which Spark's readers skip, so that they can be quarantined."""
    arrow_schema = pa.schema({"path": pa.string(), "millis": pa.int64()})
    empty_files = [
        dict(zip(arrow_schema.names, file_info)) for file_info in root.empty_files()
    ]
    return (
        root.spark.createDataFrame(pa.Table.from_pylist(empty_files, arrow_schema))
        .filter(~_to_relative_path(F.col("path"), root).rlike("(^|/)[._]"))
        .selectExpr(
            "path",
            "timestamp_millis(millis) modificationTime",
            "0L length",
            "X'' content",
        )
    )


def _to_relative_path(path: Column, root: Folder) -> Column:
    return F.substr(path, F.lit(len(root.qualified.rstrip("/") + "/") + 1))
