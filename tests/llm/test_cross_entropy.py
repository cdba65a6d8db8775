import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest

from segmentry.llm import cross_entropy
from segmentry.llm.cross_entropy import fit_models
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    plain_words_of,
    generate_text,
)

END, SMOOTHING = "<end>", 20.0


def entropies_by_brute_force(target, background, rows_to_score):
    """Return each id's token count and bits per token under both models, from in-memory counts."""
    vocab_size = (
        len({word for _, text in target + background for word in plain_words_of(text)})
        + 2
    )

    def get_bigrams(text):
        return list(pairwise([END, *plain_words_of(text), END]))

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    counts = defaultdict(Counter)
    for model, rows in {"target": target, "background": background}.items():
        for _, text in rows:
            for bigram in get_bigrams(text):
                counts[model, get_fold(text)].update([bigram, bigram[1], None])

    def compute_entropy(model, text):
        freqs = counts[model, 1 - get_fold(text)]
        scale = counts["target", 1 - get_fold(text)][None] / freqs[None]
        bits = []
        for previous, word in get_bigrams(text):
            unigram_prob = (freqs[word] * scale + 0.5) / (
                freqs[None] * scale + 0.5 * vocab_size
            )
            smoothed_count = freqs[previous, word] * scale + SMOOTHING * unigram_prob
            bits.append(
                -math.log2(smoothed_count / (freqs[previous] * scale + SMOOTHING))
            )
        return sum(bits) / len(bits)

    return {
        doc_id: (
            len(get_bigrams(text)),
            compute_entropy("target", text),
            compute_entropy("background", text),
        )
        for doc_id, text in rows_to_score
        if doc_id is not None
    }


@pytest.mark.parametrize(
    "number_bits, common_share",
    [(18, 2.0**-18), (5, 2.0**-14), (1, 1)],
    ids=["most", "some", "none"],
)
def test_scores_do_not_depend_on_which_counts_are_broadcast(
    spark, monkeypatch, number_bits, common_share
):
    monkeypatch.setattr(cross_entropy, "NUMBER_BITS", number_bits)
    monkeypatch.setattr(cross_entropy, "_COMMON_SHARE", common_share)
    background = make_edge_case_rows(
        *(generate_text(n, 5 * n) for n in range(30)), *["ka lo " * 50] * 20
    )
    target = [(n, generate_text(100 + n, 200) + " lo ka" * 9) for n in range(12)]
    rows_to_score = [*background, (900, "never seen before"), (901, target[0][1])]
    models = fit_models(
        documents(spark, target),
        documents(spark, background),
        SMOOTHING,
        entries_per_task=7_000,
    )
    actual = models.score(documents(spark, rows_to_score)).collect()
    expected = entropies_by_brute_force(target, background, rows_to_score)
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        assert row[1:4] == pytest.approx(expected[row.doc_id], abs=1e-4)
        assert row.score == pytest.approx(row.target_entropy - row.background_entropy)


def test_identifies_unseen_target_texts_by_word_order_alone(spark):
    def generate_walk_text(seed, direction):
        steps = random.Random(seed).choices([1, 2, 3], k=80)
        return " ".join(
            f"w{direction * position % 40}" for position in accumulate(steps)
        )

    corpus = documents(
        spark, [(n, generate_walk_text(n, 1 if n % 4 == 0 else -1)) for n in range(200)]
    )
    target = documents(
        spark, [(n, generate_walk_text(1_000 + n, 1)) for n in range(60)]
    )
    ranked = fit_models(target, corpus).score(corpus).orderBy("score").collect()
    assert {row.doc_id for row in ranked[:50]} == set(range(0, 200, 4))


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "a b a b"), (2, None)])
    assert [
        row.score for row in fit_models(empty_docs, docs).score(docs).collect()
    ] == [0, 0]
    assert fit_models(empty_docs, empty_docs).score(empty_docs).collect() == []
