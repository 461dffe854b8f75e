"""Detect toxic documents and their offending sentences using only document-level labels.

This is multiple-instance learning. Term weights give each sentence a toxicity probability, and a
document is toxic if any of its sentences is (noisy-OR). Fitting this to the document labels trains
the sentence-level model. A single toxic sentence is not diluted by a long text, and harmless
sentences do not raise the score, however many there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewharf.llm.sentences import Sentences, SentenceSplitter
from tidewharf.llm.slabs import (
    Bytes,
    changes,
    lists,
    iter_chunks,
    sanitize_utf8,
    with_chunk_results,
)
from tidewharf.llm.steps import store_narrow
from tidewharf.operators.joins import broadcast_if_small
from tidewharf.sources.scratch import materialize

THRESHOLD = 0.3

_LEAK_RANGE = (1e-4, 0.2)
_MIN_WEIGHT = 0.01
_STEP_EXPONENT = 0.25
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: int, sentence: string, score: double>>"
)
_BAGS_SCHEMA = "doc_id bigint, toxic boolean, sentences array<int>, terms array<int>"


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits and regularisation parameters for training.

    The model is fitted on at most `max_examples` labelled documents, sampled by a hash of their id.
    Spark counts their terms and keeps the `max_terms` most predictive ones that reach
    `min_evidence` (a log-likelihood ratio). Only occurrences of those terms are collected to the
    driver. `sparsity` and `evenness` are the L1 and L2 penalties on a weight. The L2 penalty spreads
    weight across co-occurring toxic terms, so that each is also recognised on its own.
    """

    max_examples: int = 30_000
    max_terms: int = 5_000
    min_evidence: float = 6.0
    sparsity: float = 0.3
    evenness: float = 0.2
    steps: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where a sentence's odds are the sum of the `weights` of its distinct `terms`.

    `leak` is the baseline odds of a toxic label that no sentence explains.
    """

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    leak: float


class _SentenceBags(NamedTuple):
    """Documents as bags of sentences. A hit is a vocabulary term found in a sentence."""

    document_count: int
    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    term_of_hit: np.ndarray

    def sentence_odds(self, weights: np.ndarray) -> np.ndarray:
        hit_weights = weights[self.term_of_hit]
        return np.bincount(
            self.sentence_of_hit, hit_weights, len(self.document_of_sentence)
        )

    def clean_chances(self, odds: np.ndarray, leak: float) -> np.ndarray:
        """Return each document's probability of being non-toxic, given sentence odds and leak."""
        neg_log_probs = np.bincount(
            self.document_of_sentence, np.log1p(odds), self.document_count
        )
        return np.exp(-neg_log_probs) / (1 + leak)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents that have a label (`doc_id`, `toxic`).

    Null labels and null ids are ignored. Identical texts are deduplicated into one example, which
    is toxic if any of their labels is. If either class is missing, the model scores every document
    as non-toxic.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, settings.max_examples), "doc_id")
        .groupBy(sanitize_utf8("text").alias("text"))
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            F.max("toxic").alias("toxic"),
        )
    )
    splitter = SentenceSplitter()
    terms = _select_vocabulary(examples, splitter, settings)
    bags = examples.mapInArrow(
        partial(_build_bag_rows, splitter, terms), _BAGS_SCHEMA
    ).toArrow()
    return _fit(terms, bags.sort_by("doc_id"), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each document's toxicity `score`, from 0 to 1, and its `offending` sentences.

    A sentence is offending if it reaches `threshold` on its own, or has the highest score in a
    document that reaches it. Each entry holds `start` (a 0-based code point offset), the `sentence`
    and its `score`. Null or empty text gets the model's baseline (leak) probability.
    """
    score_fn = partial(_score_texts, SentenceSplitter(), model, threshold)
    return with_chunk_results(docs, sanitize_utf8("text"), _SCORES_SCHEMA, score_fn)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, unmodified."""
    splitter = SentenceSplitter()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            scores, _ = _score_texts(splitter, model, threshold, chunk["text"])
            yield chunk.select(["row"]).filter(pc.less(scores, threshold))

    packed = docs.select(
        sanitize_utf8("text").alias("text"), F.struct("*").alias("row")
    )
    return packed.mapInArrow(filter_batches, packed.select("row").schema).select(
        "row.*"
    )


def _select_vocabulary(
    examples: DataFrame, splitter: SentenceSplitter, settings: TrainingSettings
) -> tuple[str, ...]:
    """Select the terms overrepresented in toxic documents, ranked by log-likelihood ratio."""
    term_counts = store_narrow(
        examples.mapInArrow(
            partial(_count_terms, splitter), "term string, toxic long, seen long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    )
    base_rate = term_counts.agg(F.try_divide(F.sum("toxic"), F.sum("seen"))).first()[0]
    if not base_rate or base_rate == 1:
        return ()
    toxic, total = F.col("toxic"), F.col("seen")

    def partial_llr(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    llr = partial_llr(toxic, total * base_rate) + partial_llr(
        total - toxic, total * (1 - base_rate)
    )
    candidates = term_counts.filter(
        (toxic > total * base_rate) & (llr >= settings.min_evidence)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(settings.max_terms)
    return tuple(row.term for row in top_terms.collect())


def _count_terms(
    splitter: SentenceSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        sentences = splitter.split(Bytes.of(chunk["text"]))
        encoded = sentences.terms.dictionary_encode()
        rows, terms = _distinct_pairs(
            sentences.row[sentences.sentence_of_term], encoded.indices
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
        count = partial(np.bincount, minlength=len(encoded.dictionary))
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "toxic": count(terms[is_toxic]),
                "seen": count(terms),
            }
        )


def _build_bag_rows(
    splitter: SentenceSplitter,
    terms: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        sentences = splitter.split(Bytes.of(chunk["text"]))
        sentence_ids, term_ids = _find_term_hits(sentences, terms)
        offsets = np.searchsorted(
            sentences.row[sentence_ids], np.arange(len(chunk) + 1)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "sentences": lists(offsets, np.int32(sentence_ids)),
                "terms": lists(offsets, np.int32(term_ids)),
            }
        )


def _fit(
    terms: tuple[str, ...], examples: pa.Table, settings: TrainingSettings
) -> ToxicityModel:
    """Maximise the penalised likelihood of the labels using multiplicative updates.

    A weight's gradient has a positive part from toxic documents the model does not yet explain, and
    a negative part from non-toxic documents and the penalties. Each step scales the weight by their
    ratio raised to `_STEP_EXPONENT`.
    """
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    sentence_ids, term_ids = (
        examples[name].combine_chunks() for name in ("sentences", "terms")
    )
    doc_indices = pc.list_parent_indices(sentence_ids).to_numpy()
    is_new_sentence = changes(doc_indices, sentence_ids.flatten().to_numpy())
    hits = np.cumsum(is_new_sentence) - 1, term_ids.flatten().to_numpy()
    bags = _SentenceBags(len(examples), doc_indices[is_new_sentence], *hits)

    weights, leak = np.full(len(terms), 0.1), _LEAK_RANGE[1]
    for _ in range(settings.steps):
        odds = bags.sentence_odds(weights)
        clean_probs = bags.clean_chances(odds, leak)
        doc_grads = is_toxic * clean_probs / (1 - clean_probs), ~is_toxic
        hit_grad = 1 / (1 + odds[bags.sentence_of_hit])
        pos_grad, neg_grad = (
            np.bincount(bags.term_of_hit, doc_grad[doc_indices] * hit_grad, len(terms))
            for doc_grad in doc_grads
        )
        penalty = settings.sparsity + settings.evenness * weights
        weights *= (pos_grad / (neg_grad + penalty)) ** _STEP_EXPONENT
        leak *= (doc_grads[0].sum() / (doc_grads[1].sum() + 1)) ** _STEP_EXPONENT
        leak = float(np.clip(leak, *_LEAK_RANGE))

    term_weights = {
        term: w for term, w in zip(terms, weights.tolist()) if w >= _MIN_WEIGHT
    }
    return ToxicityModel(tuple(term_weights), tuple(term_weights.values()), leak)


def _score_texts(
    splitter: SentenceSplitter, model: ToxicityModel, threshold: float, texts: pa.Array
) -> tuple[pa.Array, pa.Array]:
    text = Bytes.of(texts)
    sentences = splitter.split(text)
    bags = _SentenceBags(
        len(texts), sentences.row, *_find_term_hits(sentences, model.terms)
    )
    odds = bags.sentence_odds(np.array(model.weights))
    doc_scores = 1 - bags.clean_chances(odds, model.leak)
    sentence_scores = odds / (1 + odds)

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.row, sentence_scores)
    cutoffs = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
    )
    indices = np.flatnonzero(
        (sentence_scores >= cutoffs[sentences.row]) & (sentence_scores > 0)
    )
    return pa.array(doc_scores), _extract_offending_sentences(
        text, sentences, indices, sentence_scores[indices]
    )


def _extract_offending_sentences(
    text: Bytes, sentences: Sentences, indices: np.ndarray, scores: np.ndarray
) -> pa.Array:
    rows = sentences.row[indices]
    starts = sentences.starts[indices]
    ends = sentences.ends[indices]
    continuation_offsets = np.flatnonzero(text.data & 0xC0 == 0x80)
    start, doc_start = (
        pos - np.searchsorted(continuation_offsets, pos)
        for pos in (starts, text.offsets[rows])
    )
    excerpts = [
        text.data[a:b].tobytes().decode().rstrip() for a, b in zip(starts, ends)
    ]
    offending = pa.record_batch(
        {
            "start": np.int32(start - doc_start),
            "sentence": pa.array(excerpts, "string"),
            "score": scores,
        }
    )
    return lists(
        np.searchsorted(rows, np.arange(len(text.offsets))), offending.to_struct_array()
    )


def _find_term_hits(
    sentences: Sentences, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, term index) pairs for terms in the vocabulary."""
    term_ids = (
        pc.index_in(sentences.terms, pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return _distinct_pairs(
        sentences.sentence_of_term[term_ids >= 0], term_ids[term_ids >= 0]
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(major << 32 | np.asarray(minor))
    return np.divmod(pairs[changes(pairs)], 1 << 32)
