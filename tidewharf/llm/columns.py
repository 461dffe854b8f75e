"""Column expressions and document keys shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def exactly(name: str) -> Column:
    """Reference a column by its literal name, quoting it so dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace. Null text returns an empty array."""
    return matches(empty_if_null(text), WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def div(dividend: Column, divisor: Column | int) -> Column:
    """Integer division that is exact for every bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return div(dividend + (divisor - 1), divisor)


def document_key() -> Column:
    """Build a document join key that handles null ids and ids shared by different texts."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    # Match the key's stored type; otherwise a join would add a cast and another shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>").alias("key")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate deterministically by document `key`, returning each record as a `row` struct."""
    tie_break = F.struct(*map(exactly, docs.drop("text").columns)).cast("string")
    return (
        docs.select(
            document_key(), F.struct("*").alias("row"), tie_break.alias("tie_break")
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("tie_break"))
        )
        .filter(F.col("copy") == 1)
        .select("key", "row")
    )
