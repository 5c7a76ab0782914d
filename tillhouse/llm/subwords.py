"""Subword tokenization using a pretrained tokenizer file."""

import json
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    share,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 500
# Special tokens matching this pattern contain no word boundary, so splitting a text never breaks them up.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[A-Za-z_]+\|>")


class SubwordEncoder:
    """Caching encoder that returns the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each chunk is looked up
    in a cache to avoid re-encoding it. When the cache exceeds ``memo_words`` entries, the newest are evicted until it
    is three-quarters full, since the most frequent words tend to appear first. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str | None = None, memo_words: int = MAX_CACHED_WORDS):
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spellings = [
            self.tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.tokenizer.get_vocab_size())
        ]
        self._token_lengths = np.array(list(map(len, self.spellings)))
        self._by_words = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._memo_words = memo_words
        self._memo = pa.record_batch(
            {name: pa.array([], pa.large_binary()) for name in ("word", "ids")}
        )

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, along with each text's offsets into it."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        dict_encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        packed_ids, byte_offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            packed_ids.view(np.uint32),
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4,
        )

    def _look_up(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each chunk's token IDs as packed uint32 bytes, encoding cache misses. Chunks must be distinct."""
        # Arrow builds a hash table on every call, so build it on the chunks (the smaller side) and probe with the cache.
        chunk_indices = pc.index_in(self._memo["word"], chunks).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(chunk_indices >= 0)
        result_indices = np.full(len(chunks), -1)
        result_indices[chunk_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = chunks.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cache_hits) + np.arange(
            len(cache_misses)
        )

        batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
        new_batches = [
            self._spell(cache_misses[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        token_ids = pa.concat_arrays(
            [
                self._memo["ids"].take(cache_hits),
                *(batch["ids"] for batch in new_batches),
            ]
        )
        if new_batches:
            cacheable = (
                batch.filter(
                    np.diff(flatten_bytes(batch["word"])[1]) <= _MAX_CACHED_WORD_LENGTH
                )
                for batch in new_batches
            )
            self._memo = pa.concat_batches([self._memo, *cacheable])
        if len(self._memo) > self._memo_words:
            self._memo = self._memo[: self._memo_words * 3 // 4]
        return token_ids.take(result_indices)

    def _spell(self, chunks: pa.LargeBinaryArray) -> pa.RecordBatch:
        """Tokenize the chunks and return a batch with each chunk in ``word`` and its token IDs in ``ids``."""
        # Disable tokenizer parallelism by default, since each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        if self._by_words:
            # Encoding all words as one pretokenized sequence is twice as fast. Byte-level tokens have one character
            # per byte, so the word offsets can be recovered from the token lengths.
            ids = np.array(encode([words], is_pretokenized=True)[0].ids, np.uint32)
            word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), word_offsets
            )
        else:
            ids_per_chunk = [
                np.array(encoded.ids, np.uint32) for encoded in encode(words)
            ]
            ids = np.concatenate(ids_per_chunk)
            offsets = lengths_to_offsets(list(map(len, ids_per_chunk)))
        return pa.record_batch({"word": chunks, "ids": to_binary_array(ids, offsets)})


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``SubwordEncoder`` to all executors. Each worker reuses its cache across tasks.

    The broadcast is about the size of the tokenizer file. ``path`` only needs to exist on the driver, and defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    return share(spark, SubwordEncoder(path))


def _splits_at_word_boundaries(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in tokenizer_config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the text can be safely split.

    These are ASCII non-letters below 0x40 (such as punctuation) that follow an ASCII letter, and spaces or line feeds
    that follow a character known not to be whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punct_after_letter = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x40)
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    # In UTF-8, non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    is_non_whitespace[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_non_whitespace[2:] |= (data[:-2] > 0xE3) & (data[:-2] < 0xF0)
    is_non_whitespace &= data > 0x20
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_punct_after_letter | (
        is_non_whitespace[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    )
    return is_boundary
