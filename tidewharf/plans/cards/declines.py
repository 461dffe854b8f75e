"""Predict the probability that a card transaction is declined.

The model is additive in log-odds: a base rate plus one effect each for the amount band, provider
and acceptor. Each effect is fitted to the residuals of the previous ones and shrunk towards zero
where data is sparse. Effects are stored as lookup tables and joined rather than held in an
in-memory vector, so the model scales to any number of providers and acceptors.
"""

import logging
import math
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.plans.cards.metrics import acceptor_name, is_declined
from tidewharf.sources.scratch import checkpoint, write_and_count

log = logging.getLogger(__name__)

LAST_TRAINING_MONTH = 202509

# Features in fitting order, each with its smoothing pseudo-count: the number of rows at the base
# rate added to the observed rows of each feature value.
PRIOR_ROWS = {"amount_band": 10, "provider_id": 12, "acceptor_name": 500}

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class DeclineModel:
    base_rate: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `decline_probability`. Null and unseen feature values have zero effect."""
        base_logit = math.log(self.base_rate / (1 - self.base_rate))
        scored = transactions.withColumn("logit", F.lit(base_logit))
        for feature, effects in self.effects:
            scored = join_dimension(scored, effects, feature).selectExpr(
                *transactions.columns, "logit + coalesce(effect, 0) AS logit"
            )
        return scored.selectExpr(
            *transactions.columns, "1 / (1 + exp(-logit)) AS decline_probability"
        )


class DeclineScores(NamedTuple):
    rows: DataFrame
    area_under_roc: float | None


def label_transactions(activity: DataFrame) -> DataFrame:
    """Build features and the `declined` label for distinct transactions with a month and status."""
    return (
        activity.dropna(subset=["yearmonth", "auth_status"])
        .distinct()
        .select(
            "txn_id",
            "provider_id",
            "yearmonth",
            "pymt_amt",
            is_declined().alias("declined"),
            F.floor(F.log2(F.abs("pymt_amt") + 1)).alias("amount_band"),
            acceptor_name().alias("acceptor_name"),
        )
    )


def fit_decline_model(train_df: DataFrame) -> DeclineModel:
    decline_count, row_count = train_df.agg(
        F.count_if("declined"), F.count("*")
    ).first()
    model = DeclineModel(base_rate=(decline_count + 1) / (row_count + 2))

    def smoothed_log_odds(declines: Column, prior_rows: int) -> Column:
        smoothed_declines = declines + prior_rows * model.base_rate
        return F.log(
            smoothed_declines / (F.count("*") + prior_rows - smoothed_declines)
        )

    # Sum as decimals so the fit does not depend on row order.
    expected_declines = F.sum(F.col("decline_probability").cast("decimal(8,7)")).cast(
        "double"
    )
    for feature, prior_rows in PRIOR_ROWS.items():
        effect = smoothed_log_odds(
            F.count_if("declined"), prior_rows
        ) - smoothed_log_odds(expected_declines, prior_rows)
        effects = model.score(train_df).groupBy(feature).agg(effect.alias("effect"))
        effects = broadcast_if_small(*write_and_count(checkpoint, effects))
        model = replace(model, effects=(*model.effects, (feature, effects)))
    return model


def train_and_score_declines(
    activity: DataFrame, last_training_month: int = LAST_TRAINING_MONTH
) -> DeclineScores:
    """Train on the months through `last_training_month` and score all later transactions."""
    transactions = checkpoint(label_transactions(activity))
    is_training = F.col("yearmonth") <= last_training_month
    model = fit_decline_model(transactions.filter(is_training))
    scored = model.score(transactions.filter(~is_training)).drop(
        "amount_band", "acceptor_name"
    )
    scored = checkpoint(scored)
    auc = area_under_roc(scored)
    log.info(
        "area under the ROC curve for the months after %d: %s", last_training_month, auc
    )
    return DeclineScores(scored, auc)


def area_under_roc(scored: DataFrame) -> float | None:
    """Estimate ROC AUC from a histogram of scores, with declines as the positive class.

    Returns None unless both classes are present.
    """
    histogram = scored.groupBy(F.floor(F.col("decline_probability") * _SCORE_BINS)).agg(
        F.count_if("declined"), F.count_if(~F.col("declined"))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
