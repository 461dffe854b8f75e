"""Tests that operators return the same rows when shuffle output is lost and recomputed."""

import pytest

import corpus_pipeline
from tests.support import assert_survives_lost_shuffles
from tidewharf.llm import queries
from tidewharf.llm.fingerprints import fingerprint_texts, with_neighbour_count
from tidewharf.llm.tables import read_table
from tidewharf.sources.scratch import materialize


def near_counts(spark, data_dir):
    return with_neighbour_count(
        materialize(fingerprint_texts(read_table(spark, data_dir, "documents")))
    )


MULTI_STAGE_QUERIES = [
    queries.simhash_near_dedup,
    queries.kd_tree_shards,
    queries.toxicity_scores,
    queries.embedding_near_dedup,
    near_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        *(pytest.param(q, marks=pytest.mark.thorough) for q in MULTI_STAGE_QUERIES),
    ],
)
def test_lost_shuffle_output_does_not_change_the_result(
    spark, event_log, data_root, query
):
    sf_dir = str(data_root / "sf0.01")
    assert_survives_lost_shuffles(spark, event_log, lambda: query(spark, sf_dir))
