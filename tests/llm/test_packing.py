from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from segmentry.llm import packing
from segmentry.llm.configurations import (
    pack_best_fit,
    solve_knapsack,
    plan_sequences,
    solve_relaxation,
)
from segmentry.llm.jobs import PACKING_TOKENIZER
from segmentry.llm.pieces import tokenize_into_pieces
from segmentry.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.samples import to_multiset, make_df


def assert_contiguous(pieces, capacity):
    """Assert each sequence is contiguous from offset 0 and fits; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def compute_coverage(configuration_counts, capacity):
    counts = np.zeros(capacity + 1)
    for configuration, multiplicity in configuration_counts.items():
        assert 0 < sum(configuration) <= capacity
        np.add.at(counts, list(configuration), multiplicity)
    return counts


def test_packing_round_trips_token_ids_for_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LANE", 20)
    capacity = 128
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    rows = make_edge_case_rows(
        *(generate_text(n, n % 70) for n in range(150)),
        *("a " * n for n in (126, 127, 128)),
    )
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    packed_df = packing.pack_pieces(
        tokenize_into_pieces(documents(spark, rows), path, capacity), capacity
    )
    pieces = packed_df.collect()
    assert to_multiset(row[:5] for row in pieces) == to_multiset(expected)
    assert (
        assert_contiguous(pieces, capacity)
        <= sum(row.length for row in pieces) / capacity + 2
    )

    unpacked = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(row.doc_ids, row.lengths, np.cumsum(row.lengths))
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[4]) for piece in expected
    )


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    rows = [(n % 5 + 1, n, "old", None) for n in range(60)]
    pieces = make_df(spark, "length int, lot int, offset string, row string", rows)
    first, second = (packing.pack_pieces(pieces.repartition(n), 7) for n in (1, 5))
    assert first.columns == ["length", "lot", "row", "sequence_id", "offset"]
    assert to_multiset(first) == to_multiset(second)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        packing.pack_pieces(make_df(spark, "length int", [(3,), (length,)]), 8)


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 64
    )
    assert packing.pack_pieces(pieces, 64).collect() == []


@pytest.mark.parametrize("capacity", [1, 7, 31, 32, 33, 150])
def test_pricing_finds_optimal_knapsack_solution(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(20):
        prices = np.arange(capacity + 1) * rng.uniform(0.8, 1, capacity + 1)
        prices[rng.random(capacity + 1) < 0.6] = 0
        best_values = [0.0]
        for size in range(1, capacity + 1):
            best_values.append(
                max(prices[n] + best_values[size - n] for n in range(1, size + 1))
            )
        solution = solve_knapsack(prices)
        assert sum(solution) <= capacity
        assert prices[list(solution)].sum() == pytest.approx(best_values[-1])


@pytest.mark.parametrize("scale", [1, 3, 10**9])
def test_lp_relaxation_and_rounded_plan_cover_histogram_exactly(scale):
    histogram = np.random.default_rng(scale).integers(0, 4 * scale, 101)
    histogram[0] = 0
    relaxed = solve_relaxation(histogram)
    plan = plan_sequences(histogram)
    assert compute_coverage(relaxed, 100) == pytest.approx(histogram)
    assert compute_coverage(plan, 100).tolist() == histogram.tolist()
    assert plan.total() <= relaxed.total() + 2


def test_lp_finds_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [600, 600, 600, 1_200]
    assert pack_best_fit(Counter(), histogram).total() == 1_100
    assert plan_sequences(histogram).total() == 900


def test_extra_passes_approach_lower_bound_when_short_pieces_are_scarce():
    lengths = (
        np.random.default_rng(0).lognormal(5.2, 0.3, 20_000).astype(int).clip(1, 512)
    )
    histogram = np.bincount(lengths, minlength=513)
    lower_bound = lengths.sum() / 512
    assert plan_sequences(histogram).total() < 1.002 * lower_bound
    assert pack_best_fit(Counter(), histogram).total() > 1.02 * lower_bound
