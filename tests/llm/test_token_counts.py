import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from segmentry.llm import tokenizing
from segmentry.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from segmentry.llm.pieces import Encoder
from segmentry.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_round_trip_tokens,
)
from segmentry.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.samples import to_multiset

FRAGMENTS = [
    *"aZ9 .,!?:;'\n\t\r\x0b\x1c\x00éİΣß字😀́ \u0085 　�<|>",
    *["  ", " the", "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "J̌", "Kalo"],
]


def generate_fuzz_texts():
    """Generate deliberately garbled texts that cover every adjacent pair of character classes."""
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=n % 14)) for n in range(12_000)]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_counts_match_reference_tokenizer(spark):
    rows = make_edge_case_rows(generate_text(1, 300), "The cat sat on the mat.")
    expected_ids = reference_token_ids(COUNTING_TOKENIZER, [text for _, text in rows])
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, expected_ids)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_chunking_preserves_counts_even_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 50_000)
    texts = generate_fuzz_texts()
    counter = TokenCounter(resolve_tokenizer_path(COUNTING_TOKENIZER))
    expected = list(map(len, reference_token_ids(COUNTING_TOKENIZER, texts)))
    for batch_slice in (slice(500), slice(1_000), slice(None), slice(None)):
        assert (
            counter.count(pa.array(texts[batch_slice])).tolist()
            == expected[batch_slice]
        )


def test_cache_computes_only_new_chunks_and_handles_hash_collisions(monkeypatch):
    def compute_lengths(chunks):
        computed.extend(chunks)
        return pa.array(map(len, chunks), pa.int32())

    def lookup(*chunks):
        return cache.recall(
            pa.array(chunks, pa.large_binary()), compute_lengths
        ).to_pylist()

    cache = tokenizing.ChunkCache(pa.int32())
    computed = []
    assert lookup("a", "bb") + lookup("ccc", "a") + lookup("bb", "ccc") == [
        1,
        2,
        3,
        1,
        2,
        3,
    ]
    assert computed == ["a", "bb", "ccc"]
    monkeypatch.setattr(
        tokenizing, "hash_words", lambda words: np.zeros(len(words), np.uint64)
    )
    assert lookup("dddd") + lookup("eeeee", "dddd") == [4, 5, 4]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_chunking_preserves_token_ids(name):
    texts = generate_fuzz_texts()
    ids, sizes = Encoder(resolve_tokenizer_path(name)).encode(pa.array(texts))
    expected = reference_token_ids(name, texts)
    assert sizes.tolist() == list(map(len, expected))
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


def build_toy_tokenizer(path, **byte_level_kwargs):
    """Build and save a BPE tokenizer that splits its vocabulary entry "abc" into "a" and "bc"."""
    vocab = {
        token: n
        for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc", "Ġ", "cĠ"])
    }
    tokenizer = Tokenizer(
        models.BPE(vocab, [("c", "Ġ"), ("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, **byte_level_kwargs
    )
    tokenizer.save(str(path))
    return tokenizer


def test_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    tokenizer = build_toy_tokenizer(tmp_path / "t.json")
    assert set(find_round_trip_tokens(tokenizer)) == {"a", "b", "c", "bc", "ab", "Ġ"}
    assert TokenCounter(str(tmp_path / "t.json")).count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]


def test_cross_word_merges_disable_encoder_chunking_and_are_rejected_by_counter(
    tmp_path,
):
    tokenizer = build_toy_tokenizer(tmp_path / "t.json", use_regex=False)
    ids, _ = Encoder(str(tmp_path / "t.json")).encode(pa.array(["c a"]))
    assert ids.tolist() == tokenizer.encode("c a").ids == [7, 0]
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        TokenCounter(str(tmp_path / "t.json"))
