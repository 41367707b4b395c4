"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word."""

import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlake.llm.arrays import from_list_array, to_list_array
from ledgerlake.llm.words import strings_from_offsets, text_bytes

MAX_REMEMBERED_WORDS = 1_200_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 4096
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"

# Byte-level BPE maps unprintable bytes to characters starting at U+0100. Tab is left unmapped here
# so that it can be used as the word delimiter.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    (
        0x100 + _UNPRINTABLE.index(byte)
        if byte in _UNPRINTABLE and byte != ord("\t")
        else byte
    )
    for byte in range(256)
]


class CachingTokenizer:
    """A tokenizer whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can be split at those
    boundaries and each word looked up in a cache. Other tokenizers fall back to whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        if not self._by_word:
            ids, offsets = from_list_array(self._encode_each(texts.fill_null("")))
            return ids.to_numpy(), offsets
        data, text_offsets = text_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = strings_from_offsets(data, word_offsets).dictionary_encode()
        ids, offsets = from_list_array(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.to_numpy(), offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # Frequent words tend to be cached early, so evict the newer half when the cache overflows.
        cache_size = (
            len(ids) if len(ids) <= MAX_REMEMBERED_WORDS else MAX_REMEMBERED_WORDS // 2
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Plain words (one pre-token) call the model directly at a third of the cost."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
        byte_chars = (
            "\t".join(words.filter(is_plain).to_numpy(False)).encode().decode("latin-1")
        )
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = array("I"), array("q", [0])
        for pre_token in byte_chars.translate(_BYTE_SYMBOLS).split():
            ids.extend([token.id for token in tokenize(pre_token)])
            offsets.append(len(ids))
        plain_ids = to_list_array(np.asarray(ids), np.asarray(offsets))
        all_ids = pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has one core.
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            strings = texts[start : start + _WORDS_PER_CALL].to_numpy(False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], CachingTokenizer]:
    """Broadcast a tokenizer file and return a function that lazily loads it on each worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_tokenizer() -> CachingTokenizer:
        # Workers keep their copy of a broadcast between tasks, so the word cache is reused too.
        worker_state = broadcast.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(worker_state["definition"])
        return worker_state["tokenizer"]

    return get_tokenizer


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(_is_split_safe(token) for token in definition.get("added_tokens", []))
    )


def _is_split_safe(token: dict) -> bool:
    """Return whether an added token is never split and never part of a plain word."""
    data = np.frombuffer(f" {token['content']}".encode(), np.uint8)
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and not len(
        _find_word_boundaries(data, np.array([], int))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer is guaranteed to split."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # No whitespace character starts with one of these UTF-8 lead bytes.
    is_non_space_lead = ((data >= 0xC3) & (data <= 0xE0)) | (data >= 0xE4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & (is_letter | is_non_space_lead)[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1]
        & ((data == ord(".")) | (data == ord(",")) | (data == ord("!")))[1:]
    )
    is_boundary[1:-1] |= (
        is_visible[:-1] & ((data == ord(" ")) | (data == ord("\n")))[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
