import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm.licence_templates import BASE_TEMPLATES, TEMPLATES, Template
from segmentry.llm.licences import LicenceIndex, scan_licences
from segmentry.llm.words import ALPHANUMERIC, split_words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    plain_words_of,
    generate_text,
)
from tests.samples import to_multiset

# Synthetic MIT notice: reworded, reflowed and formatted as a block comment.
REWORDED_MIT = """
 * PERMISSION IS HEREBY GRANTED, free of charge, to any person or company obtaining a
 * copy of this program and associated documentation (the "Software"), to deal in the
 * Software without restriction, including the rights to use, copy, modify, merge,
 * publish, distribute, sublicense, and/or sell copies of the Software
"""


def find_licence_matches(texts, templates=TEMPLATES):
    words = split_words(pa.array(texts), ALPHANUMERIC)
    return LicenceIndex(templates, 0.75, 3).matches(words).to_pylist()


def test_finds_every_occurrence_of_base_licence_names(spark):
    rows = make_edge_case_rows(
        "MIT License",
        "cc by cc by-cc_BY cc",
        "by GNU General\nPublic   License, the Apache-License; gnu general license",
        "submit license, MIT Licenses, MİT license, cc é by, cc by",
        generate_text(1, 20_000) + " apache license",
    )

    def scan_by_brute_force(text):
        words = plain_words_of(text)
        names = [
            (template.label, plain_words_of(template.wording))
            for template in BASE_TEMPLATES
        ]
        return len(words), tuple(
            (position, label)
            for position in range(len(words))
            for label, name in names
            if words[position : position + len(name)] == name
        )

    def get_base_matches(row):
        return tuple(
            (m.word, m.label) for m in row.matches if m.template < len(BASE_TEMPLATES)
        )

    actual = scan_licences(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, get_base_matches(row)) for row in actual
    ) == to_multiset((doc_id, *scan_by_brute_force(text)) for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_matches_do_not_cross_document_boundaries():
    assert find_licence_matches(["see the mit", "", "license cc", "by"]) == [
        [],
        [],
        [],
        [],
    ]


def test_reworded_notice_matches_unless_key_phrase_is_missing():
    without_key_phrase = REWORDED_MIT.replace("free of charge", "for a charge")
    (match,), no_matches = find_licence_matches(
        [f"one two {REWORDED_MIT}", without_key_phrase]
    )
    assert (match["label"], match["word"], no_matches) == ("mit", 6, [])
    assert 0.75 <= match["score"] < 1


def test_reports_specific_labels_alongside_base_labels():
    (matches,) = find_licence_matches(
        ["Under CC BY-NC 4.0 or the Apache License, Version 2.0."]
    )
    assert [match["label"] for match in matches] == [
        "cc-by",
        "cc-by-nc",
        "apache",
        "apache-2.0",
    ]


def test_index_matches_brute_force_search():
    wordings = [plain_words_of(template.wording) for template in TEMPLATES]
    doc_freq = Counter(word for wording in wordings for word in set(wording))
    rng = random.Random(2)

    def perturb(wording):
        choices = (
            [[word]] * 22 + [[], ["x"], [word, rng.choice(wording)]] for word in wording
        )
        return [word for options in choices for word in rng.choice(options)]

    def match_by_brute_force(words):
        def find_shifts(phrase, position):
            candidates = (
                position + shift for shift in range(-3, 4) if position + shift >= 0
            )
            return [
                i - position for i in candidates if words[i : i + len(phrase)] == phrase
            ]

        for template_index, (template, wording) in enumerate(zip(TEMPLATES, wordings)):
            parts = [
                plain_words_of(part)
                for part in template.wording.replace("]", "[").split("[")
            ]
            key_phrases = [
                (sum(map(len, parts[:n])), parts[n]) for n in range(1, len(parts), 2)
            ]
            weights = np.log1p([len(TEMPLATES) / doc_freq[word] for word in wording])
            for start in range(-len(wording), len(words)):
                key_shifts = [
                    find_shifts(phrase, start + offset)
                    for offset, phrase in key_phrases
                ]
                if 0 in key_shifts[0] and all(key_shifts):
                    matched = [
                        bool(find_shifts([word], i))
                        for i, word in enumerate(wording, start)
                    ]
                    if weights[matched].sum() / weights.sum() >= 0.75:
                        yield start + key_phrases[0][0], template_index

    texts = [
        perturb(rng.choice(wordings) + rng.choice(wordings[-8:])) for _ in range(60)
    ]
    actual = find_licence_matches([" ".join(words) for words in texts])
    assert sum(match["score"] < 1 for matches in actual for match in matches) > 15
    for words, matches in zip(texts, actual):
        assert [(m["word"], m["template"]) for m in matches] == sorted(
            match_by_brute_force(words)
        )


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        find_licence_matches(["text"], [Template("vague", "some words")])
