import random
from itertools import combinations

import numpy as np
import pytest

from segmentry.llm import shingles, signature_tree
from segmentry.llm.jaccard import JaccardJoin
from segmentry.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    find_connected_components,
    words_of,
)
from tests.samples import to_multiset


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


BOILERPLATE = generate_text(2, 60)
ROWS = make_edge_case_rows(
    # One pair exactly at the threshold, and another one shingle below it.
    make_numbered_text(0, 104),
    make_numbered_text(0, 79),
    make_numbered_text(1_000, 1_104),
    make_numbered_text(1_000, 1_078),
    # A chain of near-duplicates whose endpoints share no shingles.
    *(make_numbered_text(2_000 + 10 * step, 2_100 + 10 * step) for step in range(12)),
    # A cluster of near-duplicates, some too heavily edited to match any other.
    *(mutate_text(generate_text(1, 150), seed % 7, seed) for seed in range(90)),
    *(f"{BOILERPLATE} {generate_text(seed, seed % 40)}" for seed in range(100, 160)),
    *["a b", "A \n B", "a b c", "É b", "é b", "a a a a a", "a a a a a a a", "a a a a"],
    mutate_text(generate_text(-1, 60_000), 900, 0),
)


def shingle_sets(rows):
    words_by_id = {
        doc_id: words_of(text) for doc_id, text in rows if doc_id is not None
    }
    return {
        doc_id: frozenset(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def find_similar_pairs(sets, percent=75):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


@pytest.fixture(params=["roomy", "cramped"])
def join(request, monkeypatch):
    """Build a join; if "cramped", groups span several tiles and common shingles are not counted."""
    if request.param == "roomy":
        return JaccardJoin()
    monkeypatch.setattr(shingles, "_PROBE_EVERY", 2)
    return JaccardJoin(tile_places=12, entries_per_task=12_000)


def test_components_match_brute_force(spark, join):
    sets = shingle_sets(ROWS)
    roots = find_connected_components(
        sets, [edge[:2] for edge in find_similar_pairs(sets)]
    )
    assert (roots[1], roots[3], roots[15]) == (0, 3, 4)
    expected = [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]
    assert to_multiset(join.components(documents(spark, ROWS))) == to_multiset(expected)


def test_pairs_include_every_edge_between_distinct_sets(spark, join):
    sets = shingle_sets(ROWS)
    min_id_by_set = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    edges, members = join.pairs(documents(spark, ROWS))
    assert to_multiset(members) == to_multiset(
        (n, len(s), min_id_by_set.get(s, n)) for n, s in sets.items()
    )
    assert to_multiset(edges) == to_multiset(
        (a, b, overlap / len(sets[a] | sets[b]))
        for a, b, overlap in find_similar_pairs(
            {doc_id: s for s, doc_id in min_id_by_set.items()}
        )
    )


def test_concatenated_document_is_not_grouped_with_its_parts(spark):
    texts = [generate_text(seed, 100) for seed in range(40)]
    *_, tiled = JaccardJoin()._tiles(
        documents(spark, enumerate([*texts, " ".join(texts)]))
    )
    assert tiled.isEmpty()


def test_empty_input(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def build_signature_tree(sets):
    return SignatureTree(
        [np.array(sorted(s)) for s in sets], np.array(list(map(len, sets)))
    )


@pytest.mark.parametrize("bitmap_words", [1, 128], ids=["folded", "exact"])
@pytest.mark.parametrize("percent", [30, 75, 100])
def test_tree_pruning_has_no_false_negatives(monkeypatch, bitmap_words, percent):
    monkeypatch.setattr(signature_tree, "MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(percent)
    bases = [rng.sample(range(600), rng.randint(2, 150)) for _ in range(12)]
    sets = [
        {t for t in base if rng.random() < 0.9} | {base[0]} for base in bases * 9
    ] + [{1}] * 2
    actual = build_signature_tree(sets).links(percent, np.arange(len(sets)))
    assert sorted(actual) == find_similar_pairs(dict(enumerate(sets)), percent)


def test_tree_visits_few_pairs_of_disjoint_sets():
    sets = [set(range(n // 2 * 10, n // 2 * 10 + 10)) for n in range(1_000)]
    tree = build_signature_tree(sets)
    assert len(list(tree.links(75, np.arange(1_000)))) == 500
    assert tree.pairs_visited < 5_000


def test_tree_skips_pairs_in_the_same_component():
    sets = [set(range(100)) - {n % 100} | {100 + n} for n in range(2_000)]
    tree = build_signature_tree(sets)
    component_ids = np.arange(2_000)
    for a, b, _ in tree.links(75, component_ids):
        component_ids[component_ids == component_ids[b]] = component_ids[a]
    assert len(set(component_ids)) == 1
    assert tree.pairs_visited < 2_000**2 / 10
