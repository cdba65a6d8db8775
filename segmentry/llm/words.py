"""Vectorized word splitting within a task, without allocating a Python object per word."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from segmentry.llm.arrays import sizes_to_offsets, to_binary_array, find_run_offsets

# Target batch size for text processing. A single text larger than this is never split.
SLICE_BYTES = 2 << 20

# Lookup tables flagging which of the 256 byte values are part of a word. All non-ASCII bytes are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.LargeBinaryArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def joined(cls, parts: Sequence["Words"]) -> "Words":
        """Concatenate one or more ``Words`` batches, unifying their vocabularies."""
        arrays = [
            pa.DictionaryArray.from_arrays(part.codes, part.vocabulary)
            for part in parts
        ]
        encoded = pa.chunked_array(arrays).unify_dictionaries().combine_chunks()
        offsets = sizes_to_offsets(
            np.concatenate([np.diff(part.bounds) for part in parts])
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.LargeBinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    values = words.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rebatch_by_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        # Add 64 bytes of overhead per row so that the row count of a slice is also bounded.
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(64)
        for start, end in pairwise(find_run_offsets(np.cumsum(sizes) // SLICE_BYTES)):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` flagged by the 256-entry table ``members``."""
    return np.frombuffer(data.tobytes().translate(members), bool)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    starts, _ = _word_spans(data, offsets, NOT_SPACE)
    return np.diff(np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    starts, ends = _word_spans(data, offsets, word_bytes)
    words_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    return Words.of(words, np.searchsorted(starts, offsets))


def _word_spans(
    data: np.ndarray, offsets: np.ndarray, word_bytes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    in_word = byte_mask(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1
