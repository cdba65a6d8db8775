"""Text chunking and caching to avoid re-tokenizing chunks that repeat across a corpus."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from segmentry.llm.arrays import to_binary_array, lookup_sorted
from segmentry.llm.words import Words, byte_mask, hash_words, to_utf8_buffer

# Per-worker size limit for cached chunks and their results.
MEMO_BYTES = 20 << 20
_CACHE_COLUMNS = ["stretch", "result"]

_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_VISIBLE = bytes(0x21 <= byte <= 0x7E for byte in range(256))
_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
# UTF-8 lead bytes of the characters U+00C0 to U+07FF, none of which is whitespace.
_VISIBLE_UTF8_LEAD = bytes(0xC3 <= byte <= 0xDF for byte in range(256))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> tuple[Tokenizer, dict]:
    """Load a tokenizer with truncation and padding disabled, and its settings minus ``model``."""
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(definition)
    if settings.pop("model").get("dropout"):
        raise ValueError(f"{path} tokenizes at random")
    return tokenizer, settings


def added_tokens_are_chunk_safe(settings: dict) -> bool:
    """Return whether every added token fits in one chunk and matches regardless of context."""
    return not any(
        re.search(r"[\s.,;:!?]", token["content"])
        or any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in settings["added_tokens"]
    )


def is_plain_byte_level(settings: dict) -> bool:
    """Return whether the standard byte-level pre-tokenizer is used with no normalizer."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return settings["normalizer"] is None and expected.items() <= pre_tokenizer.items()


def split_into_chunks(texts: pa.Array) -> Words:
    """Split texts losslessly at boundaries that no pre-token spans.

    A boundary occurs where whitespace follows a visible character or punctuation
    follows a letter. A chunk is typically one word with its leading space.
    """
    data, text_offsets = to_utf8_buffer(texts)
    follows_visible = byte_mask(data[:-1], _VISIBLE).copy()
    follows_visible[1:] |= byte_mask(data[:-2], _VISIBLE_UTF8_LEAD)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_visible & byte_mask(data[1:], _SPACE)
    is_boundary[1:-1] |= byte_mask(data[:-1], _LETTER) & byte_mask(
        data[1:], _PUNCTUATION
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Words.of(
        to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)
    )


class ChunkCache:
    """Per-worker cache of chunk results, backed by flat arrays.

    Entries are added until the cache is full and are never evicted. Frequent chunks tend
    to appear early enough to be cached; the rest are recomputed on each lookup.
    """

    def __init__(self, result_type: pa.DataType):
        empty_columns = [pa.array([], pa.large_binary()), pa.array([], result_type)]
        self._known = pa.record_batch(empty_columns, _CACHE_COLUMNS)
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def recall(
        self, chunks: pa.LargeBinaryArray, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return results for the distinct ``chunks``, calling ``compute`` on cache misses."""
        hashes = hash_words(chunks)
        rows = lookup_sorted(hashes, self._hashes, self._rows, -1)
        cached_chunks = self._known["stretch"].take(pa.array(rows, mask=rows < 0))
        misses = np.flatnonzero(pc.not_equal(cached_chunks, chunks).fill_null(True))
        rows[misses] = len(self._known) + np.arange(len(misses))

        uncached = chunks.take(misses)
        results = compute(
            [chunk.decode(errors="replace") for chunk in uncached.to_numpy(False)]
        )
        entries = pa.concat_batches(
            [self._known, pa.record_batch([uncached, results], _CACHE_COLUMNS)]
        )
        if entries.nbytes <= MEMO_BYTES:
            misses = misses[np.argsort(hashes[misses])]
            positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, positions, hashes[misses])
            self._known, self._rows = entries, np.insert(
                self._rows, positions, rows[misses]
            )
        return entries["result"].take(rows)
