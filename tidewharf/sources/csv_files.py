"""CSV files for external consumers: UTF-8, LF line endings, a header, and doubled quotes."""

from uuid import uuid4

from pyspark.sql import DataFrame

from tidewharf.sources.folders import Folder
from tidewharf.sources.inputs import create_empty_df

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, parent: Folder, name: str) -> Folder:
    """Write `df` as CSV to a staging folder, then rename it to `name` once complete.

    An existing target folder indicates a completed export and is not overwritten.
    """
    target = parent / name
    if not target.exists():
        staging_folder = parent / f"_draft-{uuid4().hex}"
        df.write.options(
            **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, emptyValue=""
        ).csv(staging_folder.path)
        staging_folder.publish_as(target)
    return target


def read_csv(folder: Folder, columns: list[str]) -> DataFrame:
    """Read a folder's exports as string columns matched by position; empty fields become null."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
    )
    return reader.csv(
        folder.path, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
