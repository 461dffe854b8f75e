"""Parse report grids: delimited files with four string columns and a fixed header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.delimited import DOUBLED_QUOTES, split_fields, split_lines
from tidewharf.functions.text import empty_if_null, trim_whitespace

# Maps each grid column to its header in a report file, in column order.
GRID_HEADERS = {
    "table_name": "TABLE",
    "report_date": "DATE",
    "record_count": "RECORD_COUNT",
    "amount": "AMOUNT",
}


def normalise_grid(files: DataFrame) -> DataFrame:
    """Parse each line into trimmed fields, truncated or padded to four; skip a leading header."""
    lines = files.select(
        "file_path", F.posexplode(split_lines(F.col("content"))).alias("nbr", "line")
    )
    parsed = lines.withColumn(
        "fields", split_fields(F.col("line"), DOUBLED_QUOTES)
    ).select(
        "file_path",
        (F.col("nbr") + 1).alias("line_nbr"),
        *(
            trim_whitespace(empty_if_null(F.get("fields", index)), " \t").alias(name)
            for index, name in enumerate(GRID_HEADERS)
        ),
    )
    is_header = F.array(*GRID_HEADERS) == F.lit(list(GRID_HEADERS.values()))
    return parsed.filter((F.col("line_nbr") > 1) | ~is_header)
