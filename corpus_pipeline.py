"""Pipeline that converts raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the document schema. `sf_dir` also contains the toxicity labels.

    spark-submit corpus_pipeline.py --data /data --output /results/tokens
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.llm import bpe, tables
from tidewharf.llm.columns import empty_if_null
from tidewharf.llm.mixing import build_mixed_documents, plan_mix
from tidewharf.llm.near_duplicates import drop_near_duplicates
from tidewharf.llm.pseudonyms import pseudonymize_column
from tidewharf.llm.toxicity import drop_toxic, train_toxicity
from tidewharf.session import build_session
from tidewharf.sources.scratch import materialize, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents, keeping null and empty texts."""
    return drop_toxic(
        docs, train_toxicity(docs, tables.read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Exact duplicates are reduced to a single row, as are all texts with no words.
    """
    return drop_near_duplicates(docs)


def replace_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and leaving null texts as null."""
    text = pseudonymize_column("text", tables.get_pseudonym_secret(spark))["text"]
    return _recompute_n_chars(docs.withColumn("text", text))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, emitting a document once per epoch, trimmed to its sampled words.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return _recompute_n_chars(
        build_mixed_documents(docs, plan_mix(docs, tables.SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row. Null texts yield no tokens.

    The `round_trip` column indicates whether decoding the token IDs reproduces the original bytes.
    It is false only for text that is not valid UTF-8.
    """
    texts = docs.select("doc_id", "source", "text")
    return bpe.encode(
        texts, tables.load_standard_tokenizer(), offsets=False, decoded=True
    ).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == empty_if_null("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_identifiers),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, each reading the previous stage's Parquet output.

    A staging table is dropped once the next is written, so at most two copies of the corpus exist.
    """
    docs = tables.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as staging_stack:
        for stage in upstream_stages:
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokens, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
