"""Column expressions that parse CSV text into records and fields.

Spark's CSV reader expects files with a single fixed schema. These expressions also handle file
contents stored in table rows, records with varying field counts, and per-file headers.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Quoting:
    """Regex patterns for a quote-escaping style. Possessive quantifiers keep matching linear."""

    content: str
    escaped_character: str


DOUBLED_QUOTES = Quoting(content=r'(?:[^"]++|"")*+', escaped_character=r'"(")')
BACKSLASH_ESCAPES = Quoting(
    content=r'(?:[^"\\]++|\\["\\]?+)*+', escaped_character=r'\\(["\\])'
)


def split_lines(text: Column) -> Column:
    """Split text into lines. A trailing newline adds no line, and empty text yields none."""
    return F.regexp_extract_all(
        text, F.lit(r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n)?")
    )


def split_records(text: Column, quoting: Quoting) -> Column:
    """Split CSV text into records, skipping blank lines and preserving quoted line breaks."""
    field_pattern = rf'(?:"{quoting.content}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\r?\n|\z){field_pattern}(?:,{field_pattern})*+"), 0
    )


def split_fields(record: Column, quoting: Quoting) -> Column:
    """Split a record into unquoted fields. Quoting can only begin at the start of a field."""
    field_pattern = rf'(?:"{quoting.content}"?+)?+[^,]*+'
    quoted_pattern = rf'(?s)^"({quoting.content})"?+(.*)'

    def unquote(text: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(text, quoted_pattern, group) for group in (1, 2)
        )
        unescaped = F.concat(
            F.regexp_replace(quoted, quoting.escaped_character, "$1"), suffix
        )
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({field_pattern})")
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )
