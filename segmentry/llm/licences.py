"""Licence notice detection using a positional inverted index of the templates' rarest words.

Each indexed word in a text votes, through each of its postings, for a template start position.
Positions with enough votes are verified by comparing the template with the surrounding text.
The template's key phrases must match exactly.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from segmentry.llm.arrays import (
    sizes_to_offsets,
    lists,
    find_indices,
    concat_ranges,
    offsets_to_run_ids,
    sum_by_key,
)
from segmentry.llm.licence_templates import TEMPLATES, Template
from segmentry.llm.rows import share, select_texts
from segmentry.llm.words import ALPHANUMERIC, Words, rebatch_by_bytes, split_words

_CANDIDATES_PER_BATCH = 4096


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.75,
    max_drift: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``matches`` for each row, without a shuffle.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each
    match has the ``template`` index, its ``label``, the zero-based ``word`` offset of its
    first key phrase, and a ``score``: the fraction of the template found in the text,
    weighted by inverse document frequency across the templates. Matches are sorted by
    position, then by template, and may overlap.

    Null or empty texts have no words and no matches, and long texts are not truncated. Rows with
    a null or duplicate id are scanned like any other, and empty input produces empty output.

    Args:
        max_drift: maximum number of words inserted or deleted between the first key phrase
            and any other word.
    """
    index = share(documents.sparkSession, LicenceIndex(templates, min_score, max_drift))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            columns = [
                batch["doc_id"],
                np.diff(words.bounds),
                index.value.matches(words),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "matches"])

    match_type = "struct<template int, label string, word long, score double>"
    schema = f"doc_id long, n_words long, matches array<{match_type}>"
    return select_texts(documents).mapInArrow(scan_batches, schema)


class _Pattern(NamedTuple):
    """An encoded template: word ids, normalized word weights and key phrase slices."""

    words: np.ndarray
    shares: np.ndarray
    phrases: list[slice]


class LicenceIndex:
    """Inverted index from each template's rarest words to their positions in the template.

    A template's words are indexed until their total weight reaches 1.5 times the weight a
    match is allowed to miss. Every match therefore contains an indexed word, while an
    isolated hit is not enough to trigger verification.
    """

    def __init__(self, templates: Sequence[Template], min_score: float, max_drift: int):
        self._least_score = min_score - 1e-9
        self._drift = max_drift
        self._labels = pa.array([template.label for template in templates])
        words = split_words(
            pa.array([template.wording for template in templates]), ALPHANUMERIC
        )
        self._vocabulary = words.vocabulary
        encoded_templates = [
            words.codes[start:end] for start, end in pairwise(words.bounds)
        ]
        doc_freqs = np.bincount(
            np.concatenate([np.unique(word_ids) for word_ids in encoded_templates])
        )
        idf = np.log1p(len(templates) / doc_freqs)

        self._patterns, postings, min_weights = [], [], []
        for template_id, (template, word_ids) in enumerate(
            zip(templates, encoded_templates, strict=True)
        ):
            weights = idf[word_ids] / idf[word_ids].sum()
            self._patterns.append(
                _Pattern(word_ids, weights, _find_key_phrases(template))
            )
            rarest_first = np.argsort(-weights, kind="stable")
            cutoff = np.searchsorted(
                weights[rarest_first].cumsum(), 1.5 * (1 - min_score)
            )
            indexed = rarest_first[: cutoff + 1]
            postings += [
                (word_ids[pos], template_id, pos, weights[pos]) for pos in indexed
            ]
            min_weights.append(weights[indexed].sum() - (1 - min_score))
        posting_words, self._template, self._place, weights = map(
            np.array, zip(*sorted(postings))
        )
        self._postings = sizes_to_offsets(
            np.bincount(posting_words, minlength=len(self._vocabulary) + 1)
        )
        # Store votes as integer millionths, rounded so that no candidate is missed.
        self._votes = np.ceil(1e6 * weights).astype(np.int64)
        self._votes_needed = np.floor(1e6 * np.array(min_weights)) - 1
        self._margin = max(map(len, encoded_templates)) + 2 * max_drift

    def matches(self, words: Words) -> pa.ListArray:
        """Return the list of matches for each text."""
        # Concatenate the texts, padded with unknown words so that no match can span two texts.
        unknown_id = len(self._vocabulary)
        sizes = np.diff(words.bounds)
        text_starts = sizes_to_offsets(sizes + self._margin) + self._margin
        word_ids = np.full(text_starts[-1], unknown_id, np.int32)
        code_to_id = find_indices(words.vocabulary, self._vocabulary) % (unknown_id + 1)
        word_ids[concat_ranges(text_starts[:-1], sizes)] = code_to_id[words.codes]

        results = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
        template_ids, candidate_starts = self._agreed_beginnings(word_ids)
        for template_id in np.unique(template_ids):
            starts = candidate_starts[template_ids == template_id]
            for batch in np.split(
                starts, range(_CANDIDATES_PER_BATCH, len(starts), _CANDIDATES_PER_BATCH)
            ):
                positions, scores = self._verify(
                    self._patterns[template_id], word_ids, batch
                )
                results.append(
                    (np.full(len(positions), template_id, np.int32), positions, scores)
                )

        template_ids, positions, scores = map(np.concatenate, zip(*results))
        order = np.argsort(positions, kind="stable")
        template_ids = template_ids[order]
        positions = positions[order]
        scores = scores[order]
        offsets = np.searchsorted(positions, text_starts)
        fields = [
            template_ids,
            self._labels.take(template_ids),
            positions - text_starts[offsets_to_run_ids(offsets)],
            scores,
        ]
        names = ["template", "label", "word", "score"]
        return lists(pa.StructArray.from_arrays(fields, names), offsets)

    def _agreed_beginnings(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the template ids and start positions with enough votes within the drift limit."""
        sizes = np.diff(self._postings)
        hits = np.flatnonzero((sizes > 0)[word_ids])
        postings = concat_ranges(self._postings[word_ids[hits]], sizes[word_ids[hits]])
        starts = np.repeat(hits, sizes[word_ids[hits]]) - self._place[postings]
        candidates, votes = sum_by_key(
            self._template[postings] * len(word_ids) + starts, self._votes[postings]
        )
        shifts = np.arange(-self._drift, self._drift + 1)
        candidates, votes = sum_by_key(
            np.add.outer(candidates, shifts).ravel(), votes.repeat(len(shifts))
        )
        return np.divmod(
            candidates[votes >= self._votes_needed[candidates // len(word_ids)]],
            len(word_ids),
        )

    def _verify(
        self, pattern: _Pattern, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase position and the score of each matching candidate."""
        window_offsets = np.arange(-self._drift, len(pattern.words) + self._drift)
        windows = word_ids.take(starts[:, None] + window_offsets, mode="clip")
        # Shape (candidate, shift, template word): True where the text has the expected word.
        word_matches = (
            sliding_window_view(windows, len(pattern.words), axis=1) == pattern.words
        )
        scores = 1 - ~word_matches.any(axis=1) @ pattern.shares
        first_phrase, *other_phrases = pattern.phrases
        is_match = (scores >= self._least_score) & word_matches[
            :, self._drift, first_phrase
        ].all(axis=1)
        for phrase in other_phrases:
            is_match &= word_matches[:, :, phrase].all(axis=2).any(axis=1)
        return starts[is_match] + first_phrase.start, scores[is_match]


def _find_key_phrases(template: Template) -> list[slice]:
    """Return the word slices of a template's bracketed key phrases."""
    offsets = split_words(
        pa.array(re.split(r"[\[\]]", template.wording)), ALPHANUMERIC
    ).bounds
    phrases = [
        slice(start, end)
        for start, end in zip(offsets[1::2], offsets[2::2])
        if start < end
    ]
    if not phrases:
        raise ValueError(f"the template for {template.label} has no key phrase")
    return phrases
