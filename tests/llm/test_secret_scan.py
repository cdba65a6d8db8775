"""All keys, tokens and passwords in this file are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm.randomness import ENCODINGS, deviations, infer_encoding
from tests.llm.corpora import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
NAME_PARTS = """
    get set user account request handler factory buffer stream index value manager default
    response parser config session window total update remove element string number client
""".split()


def find_expected_spans(text):
    spans = [
        (*match.span(), priority, kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    spans.sort(key=lambda span: span[::2])
    return tuple((kind, start, end) for start, end, _, kind in spans)


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_string_z_scores_have_zero_mean_and_unit_variance(spark, encoding):
    rng = random.Random(8)
    alphabet = "".join(encoding.classes)
    docs = documents(
        spark, [(n, "".join(rng.choices(alphabet, k=96))) for n in range(500)]
    )
    inferred_df = docs.select("text", infer_encoding(F.col("text")).alias("encoding"))
    matched_df = inferred_df.filter(F.col("encoding.name") == encoding.name)
    scores = np.array(
        matched_df.select(deviations(F.col("text"), F.col("encoding"))).collect()
    )[:, 0]
    assert len(scores) > 450
    assert scores.mean(axis=0) == pytest.approx([0, 0, 0], abs=0.15)
    assert scores.std(axis=0) == pytest.approx([1, 1, 1], abs=0.15)
