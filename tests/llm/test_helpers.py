import random

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import parcels, rows, words
from segmentry.llm.tiles import assign_tiles, explode_tile_pairs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, plain_words_of, words_of
from tests.samples import to_multiset, make_df


@pytest.mark.parametrize(
    "word_bytes, split",
    [(words.NOT_SPACE, words_of), (words.ALPHANUMERIC, plain_words_of)],
)
def test_split_words_matches_regex(word_bytes, split):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aZ9 \n_é😀\x1f", k=n % 9)) for n in range(300)
    ]
    for subset in (texts, texts[:2], []):
        result = words.split_words(pa.array(["before", *subset]).slice(1), word_bytes)
        decoded = [
            word.decode() for word in result.vocabulary.take(result.codes).to_pylist()
        ]
        bounds = zip(result.bounds, result.bounds[1:])
        assert [decoded[start:end] for start, end in bounds] == list(map(split, subset))


def test_rebatching_preserves_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 1_000)
    texts = ["a" * 300] * 9 + ["b" * 5_000, None, ""]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in words.rebatch_by_bytes([batch.slice(0, 0), batch])
    ]
    assert sum(chunks, []) == texts and len(chunks) > 3 and all(chunks)


def test_entries_are_grouped_by_bucket_and_round_trip():
    ids = np.array([0, -1, 2**63 - 1, -(2**63), 7, 7])
    packed = parcels.send(np.array([2, 0, 2, 2, 5, 0]), ids, np.arange(6))
    assert packed["bucket"].to_pylist() == [0, 2, 5]
    assert parcels.read_entries([packed.slice(1, 1)], 2).tolist() == [
        ids[[0, 2, 3]].tolist(),
        [0, 2, 3],
    ]
    assert parcels.read_entries([parcels.send(ids[:0], ids[:0])], 1).shape == (1, 0)


@pytest.mark.parametrize(
    "sieve_words", [1, rows.SIEVE_WORDS], ids=["saturated", "roomy"]
)
def test_id_filters_are_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(rows, "SIEVE_WORDS", sieve_words)
    docs = documents(spark, [(doc_id, "x") for doc_id in [*range(-300, 300), 0, None]])
    ids = spark.range(-300, 900, 2).selectExpr("int(id) AS doc_id")
    matched = rows.filter_by_ids(docs, ids)
    unmatched = rows.exclude_ids(docs, ids)
    assert matched.columns == unmatched.columns == docs.columns
    assert to_multiset(matched.select("doc_id")) == to_multiset(
        (n,) for n in [*range(-300, 300, 2), 0]
    )
    assert to_multiset(unmatched.select("doc_id")) == to_multiset(
        (n,) for n in [*range(-299, 300, 2), None]
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c")])
    assert to_multiset(
        rows.deduplicate_by_key(docs).select("doc_id", "text")
    ) == to_multiset([(1, "b"), (2, None)])


def test_tiles_cover_every_pair_with_an_unsettled_member(spark):
    members = [(0, member_id, 1, member_id >= 25) for member_id in range(200)]
    schema = "group long, id long, weight int, settled boolean"
    tiled = assign_tiles(
        make_df(spark, schema, [*members, (1, 900, 1, True)]), "id", 10
    )
    ids_by_tile_pair = {}
    for row in explode_tile_pairs(tiled).collect():
        ids_by_tile_pair.setdefault((row["group"], row.low, row.high), []).append(
            row.id
        )
    candidate_pairs = {
        (a, b) for ids in ids_by_tile_pair.values() for a in ids for b in ids
    }
    assert {(a, b) for a in range(25) for b in range(200)} <= candidate_pairs
    assert (
        max(map(len, ids_by_tile_pair.values())) < 40
        and len(ids_by_tile_pair) <= 3 * 21
    )
