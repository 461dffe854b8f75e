"""Queries that apply each corpus operator to a full table and return per-row audit columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewharf.llm import bpe, tables, toxicity
from tidewharf.llm.embeddings import cluster_embeddings
from tidewharf.llm.main_text import extract_main_text
from tidewharf.llm.mixing import plan_mix, count_sampled_words
from tidewharf.llm.near_duplicates import cluster_near_duplicates
from tidewharf.llm.pseudonyms import pseudonymize
from tidewharf.llm.sharding import assign_shards
from tidewharf.llm.simhash import as_hex
from tidewharf.llm.substrings import remove_repeated_passages
from tidewharf.llm.tables import read_table
from tidewharf.sources.inputs import Inputs

SHARDS = 16


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words seen in an earlier document, and report the removals."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    text_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_sha256, "removed")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn("fingerprint", as_hex("fingerprint"))


def kd_tree_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, by source, language and length."""
    docs = Inputs(spark, sf_dir)["documents"]
    return assign_shards(docs, ["source", "lang", "n_chars"], shards=SHARDS).select(
        "key.doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences. Training omits held-out labels."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, tables.read_training_labels(spark, sf_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity 0.95 or higher, and its resulting cluster."""
    return cluster_embeddings(Inputs(spark, sf_dir)["embeddings"])


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the personal identifiers in each document with pseudonyms."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize(docs, tables.get_pseudonym_secret(spark))
    return pseudonymized.withColumn("n_replaced", F.size("replaced").cast("bigint"))


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each HTML page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights 5, 2 and 1 assigned round-robin."""
    return count_sampled_words(
        plan_mix(read_table(spark, sf_dir, "documents"), tables.SOURCE_WEIGHTS)
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(
        docs, tables.load_standard_tokenizer(), offsets=False, decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
