"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """key row size offset shard slot score offending fingerprint spans name start end
    bucket token_ids decoded replaced component_id point unit origin place weight copy _slice
    n_near copies list with.dot""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""
    rows_with_defaults = ((*row, *("web", "en")[len(row) - 2 :]) for row in rows)
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, source, None if text is None else len(text))
            for doc_id, text, source, lang in rows_with_defaults
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return ds.dataset(f"{data_dir}/{table}.parquet").to_table().to_pylist()


def assert_no_python_operators(plans: list[str]) -> None:
    assert plans and not any(
        re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans
    )
