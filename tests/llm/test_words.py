"""Tests for word splitting, hashing and tokenization against reference implementations."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm.tokenizing import CachingTokenizer
from ledgerlake.llm.words import Words

FRAGMENTS = [*"ab \n\t.,!'é1<", "  ", "'s", "\r\n", "\x0b", "\x00", "\x85", "\xa0", " "]
FRAGMENTS += ["　", "日本", "😀", "Àß", "<|endoftext|>", "x" * 17]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def read_tokenizer_definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    joined = words.joined(np.arange(len(words.starts)), words.bounds)
    assert joined.to_pylist() == [" ".join(doc_words) for doc_words in expected]
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("ledgerlake.llm.tokenizing.MAX_REMEMBERED_WORDS", 50)
    cached = CachingTokenizer(read_tokenizer_definition(name))
    reference = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids, offsets = cached.encode(pa.array(texts, pa.string()))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("content", ["two words", "word"])
def test_handles_multiword_and_subword_added_tokens(content):
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    definition["added_tokens"].append(
        definition["added_tokens"][0] | {"id": 50257, "content": content}
    )
    sentence = "just two words, no swords"
    ids, _ = CachingTokenizer(json.dumps(definition)).encode(pa.array([sentence]))
    assert (
        ids.tolist() == Tokenizer.from_str(json.dumps(definition)).encode(sentence).ids
    )
