"""Tokenizing documents and splitting long ones into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmentry.llm import tokenizing
from segmentry.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    lists,
    offsets_to_run_ids,
)
from segmentry.llm.rows import share, select_texts
from segmentry.llm.words import Words, rebatch_by_bytes

# The pre-tokens of word-level BPE: contractions, letters, single digits and other symbols.
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# Normalisers that give the same result whether applied to a whole text or chunk by chunk.
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_CHUNKS_PER_CALL = 256


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens, without a shuffle.

    Each document is encoded as its token ids followed by ``eos_id``. If that exceeds
    ``capacity``, it is split into full pieces and a remainder. The output columns are
    ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids``
    (token ids as little-endian unsigned 32-bit integers).

    Null or empty text produces only ``eos_id``. Rows with a null or duplicate id still
    produce their own pieces, so every upsampled copy in a data mix is packed. Empty input
    produces empty output.
    """
    encoder = share(documents.sparkSession, Encoder(tokenizer_path))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, sizes = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), eos_id)
            sizes = sizes + 1
            piece_offsets = sizes_to_offsets(-(-sizes // capacity))
            row_indices = offsets_to_run_ids(piece_offsets)
            piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
            lengths = np.minimum(
                sizes[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, 4 * sizes_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_texts(documents).mapInArrow(tokenize_partition, schema)


class Encoder:
    """Encodes text to token ids inside a task, using any ``tokenizers`` file.

    If the tokenizer is known to process chunks of text independently, each distinct
    chunk is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer, config = tokenizing.load_tokenizer(tokenizer_path)
        self._by_stretches = tokenizing.added_tokens_are_chunk_safe(config) and (
            tokenizing.is_plain_byte_level(config) or _is_word_level(config)
        )
        self._memo = tokenizing.ChunkCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_stretches:
            chunks = tokenizing.split_into_chunks(texts)
        else:
            chunks = Words.of(texts.cast(pa.large_binary()), np.arange(len(texts) + 1))
        encoded = self._memo.recall(chunks.vocabulary, self._encode_apart).take(
            chunks.codes
        )
        ids = encoded.flatten().to_numpy().astype("<u4", copy=False)
        return ids, np.diff(encoded.offsets.to_numpy()[chunks.bounds]).astype(np.int64)

    def _encode_apart(self, chunks: list[str]) -> pa.ListArray:
        ids, sizes = [], []
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            tokens = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += tokens.ids
            sizes += np.bincount(
                np.array(tokens.word_ids, int), minlength=len(batch)
            ).tolist()
        return lists(np.array(ids, np.uint32), sizes_to_offsets(sizes))


def _is_word_level(config: dict) -> bool:
    normaliser = config["normalizer"]
    steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    pretokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    return pretokenizers == [
        _WORD_SPLIT_PRETOKENIZER,
        _BYTE_LEVEL_PRETOKENIZER,
    ] and all(step in _LOCAL_NORMALISERS for step in steps)
