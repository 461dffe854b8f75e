"""Tests for approximate aggregates against exact values, and for models on held-out data."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support import run_sql, values
from tidewharf.plans.cards import declines
from tidewharf.plans.cards.queries import acceptor_counts_approx, card_decline_model
from tidewharf.plans.crm.job_functions import predict_job_functions
from tidewharf.plans.crm.queries import contact_job_function_model
from tidewharf.plans.feed.queries import feed_latency_quantiles
from tidewharf.sources.inputs import Inputs


def check_acceptor_estimates(spark, data_dir: str) -> None:
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, "exact_acceptor_counts").to_pylist()
    )
    estimated = values(acceptor_counts_approx(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_acceptor_estimates_are_within_tolerance(spark, data_dir):
    check_acceptor_estimates(spark, data_dir)


def test_acceptor_estimates_handle_high_cardinality_empty_and_null_names(
    spark, sandbox
):
    high_cardinality_rows = [
        {"provider_id": 1, "yearmonth": 202501 + i % 3, "acceptor": f"t{i % 50_000}"}
        for i in range(100_000)
    ]
    missing_name_rows = [
        {"provider_id": 2, "yearmonth": 1, "merchant_name": ""},
        {"provider_id": 3, "yearmonth": 1},
    ]
    sandbox.fill(card_activity=high_cardinality_rows + missing_name_rows)
    check_acceptor_estimates(spark, sandbox.data_dir)


def test_latency_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = dict(
        map(dict.values, run_sql(data_dir, "sorted_daily_latencies").to_pylist())
    )
    estimated = values(feed_latency_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (day, len(exact[day])) for day in sorted(exact)
    ]
    for day, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert exact[day][min_rank - 1] <= quantile <= exact[day][max_rank - 1]


def test_job_function_model_meets_accuracy_threshold_on_test_split(spark, data_dir):
    predictions = predict_job_functions(Inputs(spark, data_dir)["contact_matrix"])
    test_split = predictions.rows.filter("split_name = 'test'")
    is_correct = values(test_split, "predicted_function = mkt_job_function")
    assert predictions.test_accuracy == pytest.approx(np.mean(is_correct))
    assert predictions.test_accuracy >= 0.8


def test_job_function_model_is_fit_on_training_split_only(spark, sandbox):
    training_date = {"create_date": datetime(2020, 1, 1)}
    training_rows = [
        {"title": "Tax Analyst", "mkt_job_function": "Finance", **training_date},
        {"title": "Nurse", "mkt_job_function": "Clinical", **training_date},
        {"title": "Head Nurse", "mkt_job_function": "Clinical", **training_date},
    ]
    scoring_rows = [
        {"title": "TAX lead", "mkt_job_function": "Legal"},
        {"title": "???"},
        {"title": " \t"},
    ]
    sandbox.fill(contact_matrix=training_rows + scoring_rows)
    predicted = contact_job_function_model(spark, sandbox.data_dir).filter(
        "split_name != 'train'"
    )
    assert values(predicted, "title", "split_name", "predicted_function") == [
        ("???", "unlabelled", "Clinical"),
        ("TAX lead", "test", "Finance"),
    ]
    for training_subset, expected in ((training_rows[:1], {"Finance"}), ([], {None})):
        sandbox.fill(contact_matrix=training_subset + scoring_rows)
        predicted = contact_job_function_model(spark, sandbox.data_dir)
        assert set(values(predicted, "predicted_function")) == expected


def test_job_function_model_supports_many_classes(sandbox):
    sandbox.fill(
        contact_matrix=[
            {
                "title": f"Head of area{i}",
                "mkt_job_function": f"F{i}",
                "create_date": created_at,
            }
            for i in range(300)
            for created_at in (datetime(2020, 1, 1), None)
        ]
    )
    assert (
        predict_job_functions(sandbox.run.inputs["contact_matrix"]).test_accuracy == 1
    )


def test_decline_model_auc_and_calibration_on_holdout_months(spark, data_dir):
    scores = declines.train_and_score_declines(Inputs(spark, data_dir)["card_activity"])
    declined, probability = map(
        np.array, zip(*values(scores.rows, "declined", "decline_probability"))
    )
    margins = np.subtract.outer(probability[declined], probability[~declined])
    assert scores.area_under_roc == pytest.approx(
        (np.sign(margins).mean() + 1) / 2, abs=0.001
    )
    assert scores.area_under_roc >= 0.63
    assert abs(probability.mean() - declined.mean()) <= 0.07


def test_holdout_labels_do_not_leak_into_decline_probabilities(spark, sandbox):
    def predict_probabilities(
        training_rows: list[dict], holdout_status: str
    ) -> list[float]:
        holdout_rows = [
            {"provider_id": 1, "pymt_amt": Decimal(-5)},
            {"provider_id": 2},
            {},
        ]
        holdout_fields = {"yearmonth": 202510, "auth_status": holdout_status}
        sandbox.fill(
            card_activity=training_rows + [row | holdout_fields for row in holdout_rows]
        )
        scored = card_decline_model(spark, sandbox.data_dir)
        return [
            prob for _, prob in values(scored, "provider_id", "decline_probability")
        ]

    training_rows = [
        {
            "txn_id": i,
            "provider_id": provider,
            "yearmonth": 202509,
            "auth_status": status,
        }
        for i in range(20)
        for provider, status in ((1, "Declined"), (2, "Settled"))
    ]
    p_unknown, p_high_risk, p_low_risk = predict_probabilities(
        training_rows, "Declined"
    )
    assert 0 < p_low_risk < p_unknown < p_high_risk < 1
    assert predict_probabilities(training_rows, "Settled") == [
        p_unknown,
        p_high_risk,
        p_low_risk,
    ]
    assert predict_probabilities([], "Settled") == [0.5] * 3
