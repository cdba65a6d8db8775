"""Input features for a word, built from the whole word and from its character n-grams.

Each contributes a learned embedding and log odds, which measure how much more often it occurs
in toxic documents than in clean ones. The n-grams generalize to unseen forms of a word.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from segmentry.llm.arrays import (
    sizes_to_offsets,
    find_indices,
    concat_ranges,
    offsets_to_run_ids,
    sum_by_key,
)
from segmentry.llm.words import Words, to_utf8_buffer

GRAM_BYTES = (4, 5, 6, 7, 8)
EMBEDDING_SIZE = 3
EVIDENCE_SIZE = 3
INPUT_SIZE = EVIDENCE_SIZE + 2 * EMBEDDING_SIZE

# Words and n-grams below the minimum document frequency are out of vocabulary.
# Log odds are smoothed with a neutral prior of _PRIOR_DOC_FREQ pseudo-counts.
_MIN_DOC_FREQ = 4
_PRIOR_DOC_FREQ = 15

# Approximate n-grams per word, used to keep combined log odds on the scale of a single n-gram.
_TYPICAL_GRAM_COUNT = 15

_WORDS_PER_BATCH = 1 << 15


class Spellings(NamedTuple):
    """Lexicon indices of distinct words (-1 if unknown) and of each word's known n-grams."""

    entries: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> "Spellings":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        ngrams = self.grams[concat_ranges(self.bounds[indices], sizes)]
        return Spellings(self.entries[indices], ngrams, sizes_to_offsets(sizes))

    def pool(self, reducer: np.ufunc, ngram_values: np.ndarray) -> np.ndarray:
        """Reduce n-gram values to one value per word, or 0 for a word with no known n-grams."""
        pooled = np.zeros(len(self.entries), np.float32)
        has_ngrams = np.diff(self.bounds) > 0
        pooled[has_ngrams] = reducer.reduceat(
            ngram_values[self.grams], self.bounds[:-1][has_ngrams]
        )
        return pooled


class LexiconLogOdds(NamedTuple):
    """Log odds per word and per n-gram. The last word entry is for out-of-vocabulary words."""

    of_words: np.ndarray
    of_grams: np.ndarray

    def about(self, words: Spellings) -> np.ndarray:
        """Return each word's log odds, and the maximum and scaled L2 norm of its n-gram log odds.

        The norm distinguishes a variant of a toxic word from a word sharing only one n-gram.
        """
        ngram_max = words.pool(np.maximum, self.of_grams)
        ngram_norm = np.sqrt(words.pool(np.add, self.of_grams**2) / _TYPICAL_GRAM_COUNT)
        return np.column_stack([self.of_words[words.entries], ngram_max, ngram_norm])


@dataclass
class Lexicon:
    """The words and n-grams (sorted ascending) of a training sample, with their embeddings."""

    words: pa.LargeBinaryArray
    grams: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pa.LargeBinaryArray,
        doc_freqs: np.ndarray,
        rng: np.random.Generator,
    ) -> "Lexicon":
        """Build a lexicon from a vocabulary and its document frequencies.

        Frequent words are initialized with higher variance so that the network can learn
        their effect as context.
        """
        ngrams = np.concatenate(
            [_find_frequent_ngrams(vocabulary, doc_freqs, size) for size in GRAM_BYTES]
        )
        is_frequent = doc_freqs >= _MIN_DOC_FREQ
        init_std = np.append(doc_freqs[is_frequent], 0)[:, None] / doc_freqs.max(
            initial=1
        )
        return cls(
            vocabulary.filter(is_frequent),
            ngrams,
            rng.normal(0, init_std, (len(init_std), EMBEDDING_SIZE)).astype(np.float32),
            np.zeros((len(ngrams), EMBEDDING_SIZE), np.float32),
        )

    def spell(self, vocabulary: pa.LargeBinaryArray) -> Spellings:
        """Encode the words as lexicon indices and append an empty padding entry."""
        batch_starts = range(0, len(vocabulary) + 1, _WORDS_PER_BATCH)
        ngram_ids, sizes = zip(
            *(
                self._known_grams(vocabulary[n : n + _WORDS_PER_BATCH])
                for n in batch_starts
            )
        )
        word_ids = np.append(find_indices(vocabulary, self.words), -1)
        return Spellings(
            word_ids,
            np.concatenate(ngram_ids),
            sizes_to_offsets(np.concatenate([*sizes, [0]])),
        )

    def weigh(self, words: Spellings, doc_freqs: np.ndarray) -> LexiconLogOdds:
        """Compute log odds from each word's clean (row 0) and toxic (row 1) document counts."""
        toxic_prior = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)

        def compute_log_odds(
            ids: np.ndarray, ids_per_word: np.ndarray, size: int
        ) -> np.ndarray:
            totals = np.zeros((2, size), doc_freqs.dtype)
            for class_totals, class_freqs in zip(totals, doc_freqs, strict=True):
                np.add.at(class_totals, ids, class_freqs.repeat(ids_per_word))
            clean, toxic = totals / _PRIOR_DOC_FREQ
            log_odds = np.log1p(toxic / toxic_prior) - np.log1p(
                clean / (1 - toxic_prior)
            )
            return np.maximum(log_odds, 0).astype(np.float32)

        is_known = words.entries >= 0
        return LexiconLogOdds(
            compute_log_odds(words.entries[is_known], is_known, len(self.word_vectors)),
            compute_log_odds(words.grams, np.diff(words.bounds), len(self.grams)),
        )

    def embed(self, words: Spellings) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its n-gram embeddings."""
        pooled = np.column_stack(
            [words.pool(np.add, dim_values) for dim_values in self.gram_vectors.T]
        )
        pooled /= np.maximum(np.diff(words.bounds), 1)[:, None]
        return np.hstack([self.word_vectors[words.entries], pooled])

    def descend(self, words: Spellings, scaled_grads: np.ndarray) -> None:
        """Apply a gradient descent step, given scaled gradients for the output of ``embed``."""
        word_grads, ngram_grads = np.hsplit(scaled_grads, 2)
        sizes = np.diff(words.bounds)
        ngram_grads = np.repeat(
            ngram_grads / np.maximum(sizes, 1, dtype=np.float32)[:, None], sizes, axis=0
        )
        for dim in range(EMBEDDING_SIZE):
            np.subtract.at(self.word_vectors[:, dim], words.entries, word_grads[:, dim])
            np.subtract.at(self.gram_vectors[:, dim], words.grams, ngram_grads[:, dim])

    def _known_grams(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lexicon indices of known n-grams, ordered by word, and the count per word."""
        padded = _PaddedWords(words)
        ngram_ids = np.full((len(padded.owners), len(GRAM_BYTES)), -1, np.int32)
        for column, size in enumerate(GRAM_BYTES):
            start, end = np.searchsorted(
                self.grams >> np.uint64(8 * size - 8), [1, 256]
            )
            positions, ngrams = padded.grams(size)
            indices = find_indices(ngrams, self.grams[start:end])
            ngram_ids[positions[indices >= 0], column] = start + indices[indices >= 0]
        is_known = ngram_ids >= 0
        return ngram_ids[is_known], np.bincount(
            padded.owners, is_known.sum(axis=1), len(words)
        ).astype(np.int64)


def count_document_frequencies(
    words: Words, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the texts containing each word, per group. The last column is the padding entry."""
    counts = np.zeros((n_groups, len(words.vocabulary) + 1), np.int32)
    for group, (start, end) in zip(groups, pairwise(words.bounds), strict=True):
        counts[group, np.unique(words.codes[start:end])] += 1
    return counts


class _PaddedWords:
    """Concatenated words, space-padded on both sides. ``owners`` maps each byte to its word."""

    def __init__(self, vocabulary: pa.LargeBinaryArray):
        data, offsets = to_utf8_buffer(vocabulary)
        padded_offsets = sizes_to_offsets(np.diff(offsets) + 2)
        padded = np.full(padded_offsets[-1] + 8, ord(" "), np.uint8)
        padded[concat_ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = data
        self._eight_bytes = np.ndarray(padded_offsets[-1], "<u8", padded, strides=1)
        self.owners = offsets_to_run_ids(padded_offsets).astype(np.int32)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and integer encoding of each n-gram of ``size`` bytes."""
        positions = np.flatnonzero(self.owners[size - 1 :] == self.owners[: 1 - size])
        return positions, self._eight_bytes[positions] & np.uint64((1 << 8 * size) - 1)


def _find_frequent_ngrams(
    vocabulary: pa.LargeBinaryArray, doc_freqs: np.ndarray, size: int
) -> np.ndarray:
    padded = _PaddedWords(vocabulary)
    positions, ngrams = padded.grams(size)
    ngrams, ngram_freqs = sum_by_key(ngrams, doc_freqs[padded.owners[positions]])
    return ngrams[ngram_freqs >= _MIN_DOC_FREQ]
