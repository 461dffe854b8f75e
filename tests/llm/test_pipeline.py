"""Tests for the corpus pipeline. The insult and email address in the test data are fictitious."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from tests.llm.corpora import documents, prose, with_conflicting_columns, split_words
from tests.support import create_df, values
from tidewharf.llm.bpe import decode
from tidewharf.llm.tables import load_standard_tokenizer
from tidewharf.sources.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [(n, f"{prose(rng, 80, 200)}.", "abc"[n % 3]) for n in range(120)]
    toxic = [(n, f"{prose(rng, 40, 200)}. You grobnak!", "a") for n in range(120, 150)]
    duplicates = [(200, clean[0][1].upper(), "b"), clean[1], (None, clean[2][1], None)]
    edge_cases = [
        (300, "Write to jo.doe@example.com today", None),
        (301, None, "a"),
        (302, "", "a"),
    ]
    labels = [(n, int(n >= 120)) for n in range(145)]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_conflicting_columns(
        documents(spark, clean + toxic + duplicates + edge_cases)
    )
    outputs, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = current_df = materialize(
            stage(spark, current_df, str(tmp_path))
        )
        assert current_df.dtypes == docs.dtypes or name == "bpe"

    non_toxic_ids = Counter(doc_id for doc_id, *_ in clean + duplicates + edge_cases)
    assert Counter(values(outputs["toxicity"], "doc_id")) == non_toxic_ids
    assert values(outputs["simhash_near_dedup"], "doc_id") == [*range(120), 300, 301]
    texts = dict(values(outputs["pii"], "doc_id", "text"))
    assert "jo.doe" not in texts[300] and all(texts[n] == text for n, text, _ in clean)

    mixed = values(outputs["source_mix"], "doc_id", "text", "source", "n_chars")
    words_per_source = Counter(
        source for _, text, source, _ in mixed for _ in split_words(text)
    )
    assert words_per_source == {None: 12, "a": 5995, "b": 2398, "c": 1199}
    assert all(n_chars == len(text) for _, text, _, n_chars in mixed)
    decoded = values(
        decode(outputs["bpe"], load_standard_tokenizer()), "doc_id", "string(decoded)"
    )
    assert decoded == [row[:2] for row in mixed]
    assert all(values(outputs["bpe"], "round_trip"))


def test_round_trip_fails_only_for_invalid_utf8(spark):
    # The last text is intentionally invalid UTF-8.
    rows = enumerate([None, b"", "né 語".encode(), b"cut \xe8\xaa"])
    docs = create_df(spark, "doc_id bigint, raw binary", rows)
    docs = docs.selectExpr("doc_id", "string(raw) AS text", "'web' AS source")
    tokens_df = corpus_pipeline.tokenize(spark, docs, "")
    assert (
        values(tokens_df.filter("round_trip"), "doc_id") == [0, 1, 2]
        and tokens_df.count() == 4
    )


def test_staging_table_is_dropped_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "text")]).write.parquet(f"{tmp_path}/documents.parquet")
    input_files, input_exists = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Path(urlparse(docs.inputFiles()[0]).path))
        input_exists[:] = [file.exists() for file in input_files]
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pass", passthrough_stage)] * 4)
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "text") == ["text"]
    assert input_exists == [True, False, False, True]
    assert [file.exists() for file in input_files] == [True, False, False, False]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "source", "token_ids", "n_tokens", "round_trip"]
    assert not result.count()
