"""Exact token counts for a byte-level BPE tokenizer, with a fast path for single tokens.

BPE merges never cross pre-token boundaries, and most pre-tokens are already vocabulary
entries. However, encoding an entry's text does not always produce that entry. Each entry
is therefore encoded once up front, and only those that round-trip skip the merge step.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders

from segmentry.llm import tokenizing
from segmentry.llm.arrays import find_indices, sum_runs
from segmentry.llm.rows import share, select_texts
from segmentry.llm.words import rebatch_by_bytes


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    No BOS or EOS token is added, and a special token appearing in a text counts as one
    token. Null and empty texts have zero tokens, and long texts are not truncated. Rows
    with null or duplicate ids are counted normally, and empty input gives empty output.
    The tokenizer file is read on the driver.
    """
    counter = share(documents.sparkSession, TokenCounter(tokenizer_path))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counter.value.count(batch["text"]),
                }
            )

    return select_texts(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def find_round_trip_tokens(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each token to its decoded text, keeping only tokens that re-encode to themselves."""
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    decoder = decoders.ByteLevel()
    texts = [decoder.decode([token]) for token in vocab]
    return {
        token: text
        for (token, token_id), text in zip(vocab.items(), texts, strict=True)
        if tokenizer.encode(text, add_special_tokens=False).ids == [token_id]
    }


class TokenCounter:
    """Executor-side token counter whose size is proportional to the vocabulary."""

    def __init__(self, tokenizer_path: str):
        self._tokenizer, settings = tokenizing.load_tokenizer(tokenizer_path)
        if not (
            tokenizing.is_plain_byte_level(settings)
            and tokenizing.added_tokens_are_chunk_safe(settings)
        ):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
        round_trip_tokens = find_round_trip_tokens(self._tokenizer)
        self._whole_entries = frozenset(round_trip_tokens)
        self._whole_texts = pa.array(
            list(round_trip_tokens.values()), pa.large_binary()
        )
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._memo = tokenizing.ChunkCache(pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        chunks = tokenizing.split_into_chunks(texts)
        counts = np.ones(len(chunks.vocabulary), np.int64)
        unmatched = np.flatnonzero(
            find_indices(chunks.vocabulary, self._whole_texts) < 0
        )
        counts[unmatched] = self._memo.recall(
            chunks.vocabulary.take(unmatched), self._merge
        )
        return sum_runs(counts[chunks.codes], chunks.bounds)

    def _merge(self, chunks: list[str]) -> pa.Array:
        """Count the tokens in each chunk, skipping BPE for pre-tokens that round-trip."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        counts = []
        for chunk in chunks:
            segments = self._added.split(chunk)
            n_tokens = len(segments) - 1
            for segment in segments:
                for pre_token, _ in pre_tokenize(segment):
                    n_tokens += (
                        1
                        if pre_token in self._whole_entries
                        else len(tokenize(pre_token))
                    )
            counts.append(n_tokens)
        return pa.array(counts, pa.int32())
