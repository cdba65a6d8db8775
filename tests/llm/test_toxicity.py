"""The "insults" in these tests are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import toxicity
from segmentry.llm.recurrent import ForwardPass, Weights, project_inputs
from segmentry.llm.rows import select_texts
from segmentry.llm.toxicity import TrainingConfig, SlidingWindows, train_toxicity
from segmentry.llm.words import split_words
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.samples import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(text, seed, suffixes=("", "s", "ish", "ed", "y")):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        insult = rng.choice(["grobnak", "zzyxq", "blörf"]) + rng.choice(suffixes)
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 10 + n % 300) for n in range(500)]
    rows = make_edge_case_rows(
        *(
            make_toxic_text(text, n) if n % 5 == 0 else text
            for n, text in enumerate(texts)
        )
    )
    labels = [(n, int(n % 5 == 0 and n < 500)) for n in range(506)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (99_999, 1)]
    return train_toxicity(documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels))


def test_generalizes_to_unseen_documents_and_word_forms(spark, model):
    texts = [generate_text(1_000 + n, 10 + 3 * n) for n in range(200)]
    rows = [
        (n, make_toxic_text(t, n, ["ers", "ING"]) if n % 2 else t)
        for n, t in enumerate(texts)
    ]
    scored = model.score(documents(spark, rows)).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in scored]) >= 0.97


def test_detects_toxic_passage_at_any_position_in_long_text(model):
    words = generate_text(1, 30_000).split()
    passage = make_toxic_text(generate_text(2, 20), 2)
    texts = [
        " ".join([*words[:pos], passage, *words[pos:]])
        for pos in (0, 120, 15_000, 30_000)
    ]
    scores = model.score_texts(pa.array([" ".join(words), *texts]))
    assert (scores >= 0.5).tolist() == [False, True, True, True, True]


def test_scores_edge_case_rows_independently_and_drops_only_toxic_rows(spark, model):
    rows = make_edge_case_rows(
        generate_text(3, 40), make_toxic_text(generate_text(3, 40), 3)
    )
    docs = documents(spark, rows)
    scored = model.score(docs).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows
    )
    for row in scored:
        (expected_score,) = model.score_texts(
            pa.array([dict(rows)[row.doc_id]], pa.string())
        )
        assert 0 <= row.score <= 1 and row.score == pytest.approx(
            expected_score, abs=1e-5
        )
    clean_df = model.drop_toxic(docs)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if row[0] != 1
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = train_toxicity(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert untrained_model.score(empty_df).collect() == []
    assert untrained_model.score_texts(pa.array(["grobnak grobnak", ""])).max() < 0.5


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, generate_text(n, 50 + 100 * (n % 2))) for n in range(100)]
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    config = TrainingConfig(documents_per_label=10, bytes_per_label=5_000)
    sample = toxicity._draw_sample(
        select_texts(documents(spark, rows)), labels, config
    ).to_pylist()
    clean, toxic = (
        [row["text"] for row in sample if row["toxic"] == n] for n in (0, 1)
    )
    assert len(clean) == 10 and 4_000 < len("".join(toxic).encode()) <= 5_000
    assert {*clean, *toxic} <= {text for _, text in rows}


def test_model_learns_labels_determined_by_word_order():
    def make_example(n):
        phrase = "you grobnak not" if n % 2 else "not grobnak you"
        return f"{generate_text(n, n % 9)} {phrase} {generate_text(-n, n % 7)}"

    texts = pa.array(map(make_example, range(900)))
    labels = np.arange(900) % 2
    model = toxicity.fit(texts[:700], labels[:700])
    assert np.mean((model.score_texts(texts[700:]) >= 0.5) == labels[700:]) >= 0.95


def test_windows_overlap_and_cover_every_word():
    for size in (0, 1, 128, 129, 224, 225, 1_000):
        windows = SlidingWindows(
            split_words(pa.array([" ".join(map(str, range(size)))]))
        )
        spans = [
            set(codes) - {size}
            for codes in windows.codes(np.arange(len(windows.texts))).T
        ]
        assert set().union(*spans) == set(range(size))
        assert all(len(a & b) >= 32 for a, b in zip(spans, spans[1:]))


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(*(5 * array.astype(float) for array in Weights.random(3, 4, rng)))
    inputs = rng.normal(size=(7, 3))
    codes = rng.integers(0, 7, (6, 5))
    lengths = np.array([6, 3, 0, 1, 5])
    d_logits = rng.normal(size=5)

    def forward():
        return ForwardPass(
            weights, project_inputs(weights, inputs), codes, lengths, for_training=True
        )

    d_weights, d_inputs = forward().gradients(inputs, d_logits)
    for array, gradient in zip([*weights, inputs], [*d_weights, d_inputs]):
        baseline = forward().logits @ d_logits
        delta = 1e-7 * rng.normal(size=array.shape)
        array += delta
        assert forward().logits @ d_logits - baseline == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
