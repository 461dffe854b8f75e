"""Ad hoc runs of the card reports."""

from pyspark.sql import DataFrame, SparkSession

from tidewharf.plans.cards import declines, metrics
from tidewharf.sources.inputs import Inputs


def provider_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card metrics flattened to one row per provider, case ID and bank account."""
    inputs = Inputs(spark, data_dir)
    return metrics.build_review_sheet(inputs["card_activity"], inputs["providers"])


def acceptor_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct acceptor count per month and across all months."""
    return metrics.estimate_distinct_acceptors(Inputs(spark, data_dir)["card_activity"])


def card_decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the decline probability for each transaction after the training period."""
    return declines.train_and_score_declines(
        Inputs(spark, data_dir)["card_activity"]
    ).rows
