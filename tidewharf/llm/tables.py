"""Corpus table readers and settings shared by queries and stages."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.errors import JobError
from tidewharf.llm.bpe import Tokenizer, read_ranks
from tidewharf.llm.mixing import cycled_weights
from tidewharf.sources.folders import Folder
from tidewharf.sources.inputs import Inputs

SECRET_SETTING = "spark.tidewharf.pseudonyms.secret"
# For demos only: this secret is public, so anyone can reverse the pseudonyms it generates.
DEMO_SECRET = "tidewharf-trial"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = cycled_weights([5, 2, 1])

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work. Repartition a few small files to use all cores."""
    inputs = Inputs(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    df = inputs[name]
    has_few_files = len(df.inputFiles()) < cores
    if has_few_files and Folder(spark, inputs.path(name)).size() < _SMALL_TABLE_BYTES:
        return df.repartition(cores)
    return df


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["labels"].filter(~is_held_out())


def get_pseudonym_secret(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_SETTING, DEMO_SECRET)


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k byte-level tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {RANKS_FILE}")
    return Tokenizer(read_ranks(Path(tokenizer_dir, RANKS_FILE)))
