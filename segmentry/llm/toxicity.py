"""Toxicity scoring with a recurrent network over sliding windows of each text.

A document's score is the maximum over its windows, so a toxic passage is not diluted by
the surrounding text. Labels are per document, so training alternates between selecting
each document's highest-scoring window and fitting the network to those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.arrays import sizes_to_offsets, offsets_to_run_ids
from segmentry.llm.lexicon import (
    EVIDENCE_SIZE,
    INPUT_SIZE,
    LexiconLogOdds,
    Lexicon,
    count_document_frequencies,
)
from segmentry.llm.recurrent import Adam, ForwardPass, Weights, project_inputs, sigmoid
from segmentry.llm.rows import share, text_or_empty, select_texts
from segmentry.llm.words import ALPHANUMERIC, Words, rebatch_by_bytes, split_words
from segmentry.session import materialize

WINDOW_WORDS = 128
STRIDE_WORDS = 96
THRESHOLD = 0.5

_HIDDEN_UNITS = 8
_FOLDS = 5
_WINDOWS_PER_STEP = 64
_WINDOWS_PER_PASS = 1024
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Attributes:
        documents_per_label: maximum number of documents sampled per label (clean or
            toxic), selected by a hash of their id.
        bytes_per_label: maximum bytes of text sampled per label. Texts are never
            truncated. With ``documents_per_label``, this bounds the sample and model size.
        searches: number of rounds, each of which reselects the highest-scoring windows.
        steps: number of gradient steps per round.
    """

    documents_per_label: int = 2_000
    bytes_per_label: int = 6 << 20
    searches: int = 3
    steps: int = 80
    seed: int = 0


class SlidingWindows:
    """Overlapping windows that cover every word of each text. An empty text gets one window."""

    def __init__(self, words: Words):
        sizes = np.diff(words.bounds)
        max_shifts = np.maximum(sizes - WINDOW_WORDS, 0)
        self.bounds = sizes_to_offsets(1 - (-max_shifts // STRIDE_WORDS))
        self.texts = offsets_to_run_ids(self.bounds)
        shifts = (np.arange(len(self.texts)) - self.bounds[self.texts]) * STRIDE_WORDS
        self.starts = words.bounds[self.texts] + np.minimum(
            shifts, max_shifts[self.texts]
        )
        self.lengths = np.minimum(sizes, WINDOW_WORDS)[self.texts]
        self._codes = np.append(words.codes, np.int32(len(words.vocabulary)))

    def codes(self, indices: np.ndarray) -> np.ndarray:
        """Return the padded word codes of the selected windows, one row per time step."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return self._codes[
            np.where(steps < self.lengths[indices], self.starts[indices] + steps, -1)
        ]

    def logits(
        self, weights: Weights, inputs: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Compute logits for the selected windows, given each distinct word's input vector."""
        projected = project_inputs(weights, inputs)
        logits = np.empty(len(indices))
        for start in range(0, len(indices), _WINDOWS_PER_PASS):
            batch = indices[start : start + _WINDOWS_PER_PASS]
            forward = ForwardPass(
                weights, projected, self.codes(batch), self.lengths[batch]
            )
            logits[start : start + len(batch)] = forward.logits
        return logits


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Each score depends only on the document's text.

    Null and empty texts are scored as one empty window, and long texts are not truncated.
    Rows with null or duplicate ids are scored normally, and empty input gives empty output.
    """

    lexicon: Lexicon
    evidence: LexiconLogOdds
    weights: Weights

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5, else 0)."""
        scored = documents.select("doc_id", self._column(documents).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return documents.filter(self._column(documents) < THRESHOLD)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize(texts)
        encoded = self.lexicon.spell(words.vocabulary)
        windows = SlidingWindows(words)
        inputs = np.hstack([self.evidence.about(encoded), self.lexicon.embed(encoded)])
        logits = windows.logits(self.weights, inputs, np.arange(len(windows.texts)))
        return sigmoid(np.maximum.reduceat(logits, windows.bounds[:-1]))

    def _column(self, documents: DataFrame) -> Column:
        model = share(documents.sparkSession, self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_by_bytes(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield pa.array(model.value.score_texts(batch["text"]))

        return toxicity(F.make_valid_utf8(text_or_empty()))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of documents, using the ``toxic`` column of ``labels``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. An id with
    both labels counts as toxic, and texts are deduplicated within each label. With no toxic
    examples, the model classifies every text as clean.
    """
    sample = _draw_sample(select_texts(documents), labels, config)
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def _draw_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    doc_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(
        doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(*order)
        .limit(config.documents_per_label)
        for label in (0, 1)
    )
    label_window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text")
    return (
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .filter(F.octet_length("text") <= config.bytes_per_label)
        .select(F.make_valid_utf8("text").alias("text"), "toxic")
        .distinct()
        .withColumn("drawn_bytes", F.sum(F.octet_length("text")).over(label_window))
        .filter(F.col("drawn_bytes") <= config.bytes_per_label)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("text", "ascending")])
    )


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to in-memory texts and their binary labels."""
    rng = np.random.default_rng(config.seed)
    parts = [
        _tokenize(batch["text"])
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})])
    ]
    words = Words.joined(parts or [_tokenize(texts)])
    folds = np.arange(len(labels)) % _FOLDS
    fold_freqs = count_document_frequencies(
        words, 2 * folds + labels, 2 * _FOLDS
    ).reshape(_FOLDS, 2, -1)
    total_freqs = fold_freqs.sum(axis=0, dtype=np.int32)
    lexicon = Lexicon.of(words.vocabulary, total_freqs.sum(axis=0)[:-1], rng)
    encoded = lexicon.spell(words.vocabulary)
    windows = SlidingWindows(words)
    model = ToxicityModel(
        lexicon, lexicon.weigh(encoded, total_freqs), _init_weights(rng)
    )
    if not labels.any():
        return model
    pa.default_memory_pool().release_unused()

    # Use out-of-fold log-odds to avoid target leakage. Counting a text's own words would
    # reveal its label and make the network rely too heavily on these features for unseen texts.
    log_odds = np.stack(
        [
            lexicon.weigh(encoded, total_freqs - freqs).about(encoded)
            for freqs in fold_freqs
        ]
    )
    weights = model.weights
    optimiser = Adam(model.weights)
    vocab_size = len(encoded.entries)

    def select_top_windows() -> np.ndarray:
        logits = np.empty(len(windows.texts))
        embeddings = lexicon.embed(encoded)
        for fold in range(_FOLDS):
            idx = np.flatnonzero(folds[windows.texts] == fold)
            logits[idx] = windows.logits(
                weights, np.hstack([log_odds[fold], embeddings]), idx
            )
        return np.lexsort((-logits, windows.texts))[windows.bounds[:-1]]

    def train_step(batch: np.ndarray, lr_scale: float) -> None:
        rows = windows.texts[batch]
        feature_ids, codes = np.unique(
            folds[rows] * vocab_size + windows.codes(batch), return_inverse=True
        )
        batch_words = encoded.take(feature_ids % vocab_size)
        inputs = np.hstack(
            [
                log_odds.reshape(-1, EVIDENCE_SIZE)[feature_ids],
                lexicon.embed(batch_words),
            ]
        )
        forward = ForwardPass(
            weights,
            project_inputs(weights, inputs),
            codes,
            windows.lengths[batch],
            True,
        )
        d_logits = (sigmoid(forward.logits) - labels[rows]).astype(np.float32) / len(
            rows
        )
        d_weights, d_inputs = forward.gradients(inputs, d_logits)
        optimiser.step(d_weights, lr_scale * _NETWORK_LEARNING_RATE)
        lexicon.descend(
            batch_words,
            lr_scale * _EMBEDDING_LEARNING_RATE * d_inputs[:, EVIDENCE_SIZE:],
        )

    lr_schedule = np.linspace(1, 0.05, config.searches * config.steps)
    for round_schedule in lr_schedule.reshape(config.searches, -1).tolist():
        top_windows = select_top_windows()
        for lr_scale in round_schedule:
            train_step(rng.choice(top_windows, _WINDOWS_PER_STEP), lr_scale)
    return model


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def _init_weights(rng: np.random.Generator) -> Weights:
    """Return random weights biased to predict clean while ranking windows by their log-odds."""
    weights = Weights.random(INPUT_SIZE, _HIDDEN_UNITS, rng)
    weights.inward[2, :, :EVIDENCE_SIZE, 0] = 0.3
    weights.readout[:, 0] = [3, 1]
    weights.offset[:] = -3
    return weights
