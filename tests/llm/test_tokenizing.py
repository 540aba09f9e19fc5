"""Token counts, byte-level BPE and perfect hashing against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sigsift.llm.byte_bpe import decode, encode, ids_array, load
from sigsift.llm.perfect_hash import PerfectHash, mix
from sigsift.llm.token_counts import count_tokens, piece_encoder, text_counter
from sigsift.llm.units import PATTERN

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
ODD_TEXTS = [
    "", " ", "   ", " a", "a  b", "a   b\n\n  c ", "x\n \ny", "it's don't 's", "\x1c \x1d a\x00b", "a\t b\t\tc",
    "日本語 テキスト 😀😀", "<|endoftext|> a  <|endoftext|>", "a" * 3000, "ab" * 900 + "  ", "long word\n" * 2000,
]


@lru_cache
def library_encoding() -> tiktoken.Encoding:
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_on_odd_texts():
    bpe, library = load(RANKS), library_encoding()
    for text in ODD_TEXTS:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\x1c 　ab'sTé1٣,#", max_size=60))
def test_encoding_equals_the_library_on_mixed_blanks(text):
    assert np.frombuffer(load(RANKS).encode(text), "<u4").tolist() == library_encoding().encode_ordinary(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(name):
    path = f"{TOKENIZERS}/{name}"
    library, count = Tokenizer.from_file(path), text_counter(path)
    for text in ODD_TEXTS:
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_counts_with_sentencepiece():
    assert text_counter(f"{TOKENIZERS}/piece_bpe_32k.model")("a plain sentence") > 2


def test_columns_over_nulls_repeats_and_clashing_names(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "y"), (3, "two words", "z"), (3, "two words", "z")],
        "doc_id long, text string, n_tokens string",
    )
    rows = count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json", limit=1).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, False), (2, 0, 0, False), (3, 9, 2, True), (3, 9, 2, True)]
    coded = docs.select("doc_id", encode("text", RANKS).alias("ids"))
    back = coded.select("doc_id", ids_array("ids").alias("ids"), decode("ids", RANKS).alias("bytes")).orderBy("doc_id").collect()
    assert [len(r.ids) for r in back] == [0, 0, 2, 2]
    assert [bytes(r.bytes) for r in back] == [b"", b"", b"two words", b"two words"]
    assert count_tokens(docs.limit(0), f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 17, 5000])
def test_perfect_hash_is_minimal(n):
    keys = mix(np.array([int.from_bytes(hashlib.md5(str(i).encode()).digest()[:8]) for i in range(n)], dtype=np.uint64))
    known = PerfectHash.build(keys)
    assert sorted(known.slots(keys).tolist()) == list(range(n))
    assert [known.slot(int(k)) for k in keys[:50]] == known.slots(keys)[:50].tolist()


def test_perfect_hash_refuses_equal_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([5, 5], dtype=np.uint64))


def test_piece_encoder_equals_the_library_on_mixed_characters():
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    encode, draw = piece_encoder(tokenizer), random.Random(1)
    for _ in range(3000):
        piece = "".join(draw.choice("ab'sé1². \n\t\x1cß,ÿǅ中́") for _ in range(draw.randint(0, 20)))
        assert encode(piece) == tokenizer.encode(piece, add_special_tokens=False).ids
