"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random

import pytest

from tests.llm.corpora import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df, values
from tidewharf.llm.queries import toxicity_scores
from tidewharf.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grobnak", "snérfle", "blatch")
MODEL = ToxicityModel(terms=("grobnak", "meh"), weights=(9.0, 0.25), leak=1 / 99)


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = random.Random(1)
    rows = []
    toxic_sentences = {}
    for doc_id in range(600):
        sentences = [f"{prose(rng, 8, 300)}." for _ in range(rng.randrange(2, 30))]
        if doc_id % 5 == 0:
            toxic_sentences[doc_id] = (
                f"{prose(rng, 3, 300)} {rng.choice(INSULTS).title()}, yes!"
            )
            sentences.insert(rng.randrange(len(sentences)), toxic_sentences[doc_id])
        rows.append((doc_id, " ".join(sentences)))
    long_text = ". ".join(prose(rng, 8, 300) for _ in range(3000))
    toxic_sentences[601] = "Blatch"
    docs_df = documents(spark, [*rows, (600, long_text), (601, f"{long_text}\nBlatch")])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(400)],
    )

    model = train_toxicity(docs_df, labels_df, TrainingSettings(max_examples=300))
    assert model == train_toxicity(
        docs_df.repartition(5), labels_df, TrainingSettings(max_examples=300)
    )
    for row in score_toxicity(docs_df, model).filter("doc_id >= 400").collect():
        assert (row.score >= 0.3) == (row.doc_id in toxic_sentences)
        expected = (
            [toxic_sentences[row.doc_id]] if row.doc_id in toxic_sentences else []
        )
        assert [span.sentence for span in row.offending] == expected


def test_sentence_scores_combine_by_noisy_or_and_offsets_use_code_points(spark):
    docs_df = documents(
        spark, enumerate(["Été 語 2.0 meh meh. “GROBNAK” you!\nOk", "meh. meh? a"])
    )
    first, second = score_toxicity(docs_df, MODEL).orderBy("doc_id").collect()
    assert first.score == pytest.approx(1 - 0.99 * 0.8 * 0.1)
    assert first.offending == [(20, "GROBNAK” you!", pytest.approx(0.9))]
    assert second.score >= 0.3
    assert [span.sentence for span in second.offending] == ["meh.", "meh?"]


def test_stem_matches_unseen_word_forms_but_not_partial_prefixes(spark):
    model = ToxicityModel(terms=("grobnak-",), weights=(9.0,), leak=0.01)
    docs_df = documents(
        spark, enumerate(["Grobnakish!", "two grobnaks", "a grobnet", "grob"])
    )
    assert values(drop_toxic(docs_df, model), "doc_id") == [2, 3]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark):
    rows = [
        (1, None, None),
        (2, ""),
        (3, "?!"),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "grobnak"), (None, "a grobnak")])
    )
    assert values(score_toxicity(docs_df, MODEL), "score")[:3] == pytest.approx(
        [0.01] * 3
    )
    filtered_df = drop_toxic(docs_df, MODEL)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df) == values(
        with_conflicting_columns(documents(spark, rows))
    )


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], [(1, 1)]),
        ([(1, "text")], []),
        (
            [(1, "a"), (1, "a"), (2, None), (None, "x")],
            [(1, 0), (1, 0), (2, None), (None, 1)],
        ),
    ],
)
def test_model_trained_without_toxic_examples_drops_no_rows(spark, rows, labels):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    ).count() == len(rows)


def test_sample_corpus_holdout_meets_precision_and_recall_thresholds(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_sample_rows(data_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    predictions_and_labels = [
        (r.predicted, labels.get(r.doc_id)) for r in rows if r.held_out
    ]
    true_positives, false_positives, false_negatives = map(
        predictions_and_labels.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 4 * false_positives and true_positives >= false_negatives
