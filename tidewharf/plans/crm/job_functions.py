"""Predict contacts' job functions from free-text titles to impute missing values."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.functions.text import empty_if_null, trim_whitespace
from tidewharf.functions.times import timestamp_literal
from tidewharf.operators.joins import join_dimension
from tidewharf.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2024, 1, 1)
SMOOTHING = 0.01


class JobFunctionPredictions(NamedTuple):
    rows: DataFrame
    test_accuracy: float | None


def predict_job_functions(
    contacts: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> JobFunctionPredictions:
    """Fit naive Bayes to the titles of older labelled contacts, and apply it to all titles.

    Newer labelled contacts are held out to measure accuracy. Training and evaluation both use
    counts per title and label, so a title that occurs millions of times is one weighted row.
    """
    split_name = (
        F.when(empty_if_null("mkt_job_function") == "", "unlabelled")
        .when(F.col("create_date") < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    contacts_with_title = contacts.filter(trim_whitespace("title") != "").select(
        "contactid", "title", "mkt_job_function", split_name.alias("split_name")
    )
    counts = materialize(
        contacts_with_title.groupBy("split_name", "title", "mkt_job_function").count()
    )
    train_df, test_df = (
        counts.filter(F.col("split_name") == name) for name in ("train", "test")
    )
    title_predictions = materialize(
        _predict(train_df, counts.select("title").distinct())
    )

    is_correct = F.col("predicted_function") == F.col("mkt_job_function")
    accuracy_expr = F.try_divide(
        F.sum(is_correct.cast("int") * F.col("count")), F.sum("count")
    )
    accuracy = (
        join_dimension(test_df, title_predictions, "title")
        .agg(accuracy_expr)
        .first()[0]
    )
    log.info("accuracy of job functions on the test rows: %s", accuracy)
    predictions = join_dimension(
        contacts_with_title, title_predictions, "title"
    ).select(*contacts_with_title.columns, "predicted_function")
    return JobFunctionPredictions(predictions, accuracy)


def _tokenize_title() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _predict(train_df: DataFrame, titles: DataFrame) -> DataFrame:
    """Predict the most likely label for each title, falling back to the most frequent label.

    Only labels that co-occur with one of the title's words in training are candidates. The model
    is a table of counts per word and label, so vocabulary size and label count are unbounded.
    """
    label = F.col("mkt_job_function").alias("label")
    count = F.col("count")
    word_label_counts = materialize(
        train_df.select(label, count, F.explode(_tokenize_title()).alias("word"))
        .groupBy("word", "label")
        .agg(F.sum(count).alias("together"))
    )
    label_totals = train_df.groupBy(label).agg(
        F.sum(count).alias("contacts"),
        F.sum(count * F.size(_tokenize_title())).alias("words"),
    )
    majority_label = label_totals.agg(
        F.min_by("label", F.struct(-F.col("contacts"), "label"))
    ).first()[0]
    vocabulary = word_label_counts.select("word").distinct()

    title_words = titles.withColumn("word", F.explode(_tokenize_title()))
    in_vocab_counts = (
        join_dimension(title_words, vocabulary, "word", "left_semi")
        .groupBy("title")
        .count()
    )
    # Sum as decimals so that ties do not depend on floating-point summation order.
    word_score = F.log1p(F.col("together") / SMOOTHING).cast("decimal(14,10)")
    candidates = (
        join_dimension(title_words, word_label_counts, "word", "inner")
        .groupBy("title", "label")
        .agg(F.sum(word_score).alias("evidence"))
    )
    log_normalizer = F.log(F.col("words") / SMOOTHING + vocabulary.count())
    score = F.log("contacts") + F.col("evidence") - count * log_normalizer
    best_labels = (
        join_dimension(
            join_dimension(candidates, in_vocab_counts, "title"), label_totals, "label"
        )
        .groupBy("title")
        .agg(F.min_by("label", F.struct(-score, "label")).alias("best"))
    )
    prediction = F.coalesce("best", F.lit(majority_label)).alias("predicted_function")
    return titles.join(best_labels, "title", "left").select("title", prediction)
