"""Token counts without encoding most of the text.

Before counting, every string of the vocabulary is encoded by itself: those that come
out as one token are known to cost exactly one wherever they appear as a whole
pre-token. Such pre-tokens are counted directly; only the rest go through the merges
of the tokenizers library, once per distinct piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import read_table, text_of
from sigsift.llm.units import PATTERN, UnitCache


def cuts_at_blanks(tokenizer_json: str) -> bool:
    """Whether the tokenizer splits text as byte-level BPE does, so that pieces add up."""
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", []))
    )


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def piece_encoder(tokenizer) -> Callable[[str], list[int]]:
    """A function from a piece of text to its ids, for tokenizers that :func:`cuts_at_blanks`.

    Pieces of Latin characters are cut into pre-tokens here and go straight to the library's
    merge step, which takes a third of the time. All others take its full path, as only the
    library's own tables tell which of their characters are letters.
    """
    letters, merge = byte_letters(), tokenizer.model.tokenize
    latin, split = re.compile(r"[\n\x20-\x7E\u00A1-\u024F]*").fullmatch, regex.compile(PATTERN).findall

    def encoded(piece: str) -> list[int]:
        if not latin(piece):
            return tokenizer.encode(piece, add_special_tokens=False).ids
        return [t.id for part in split(piece) for t in merge(part.encode().decode("latin-1").translate(letters))]

    return encoded


def whole_tokens(tokenizer) -> dict[str, int]:
    """Vocabulary strings with a leading blank, without it, that encode alone as one token."""
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    words = [s for s in strings if s[:1] == " " and s[1:].strip() and "�" not in s]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {w[1:]: 1 for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1 and " " not in w[1:]}


@lru_cache(maxsize=4)
def text_counter(path: str) -> Callable[[str], int]:
    """A function that counts a text's tokens as the library for the file at ``path`` does.

    ``.model`` files go to sentencepiece, all others to tokenizers. Begin, end and other
    added special tokens, truncation and padding are left out; strings of special tokens
    inside a text are handled as the library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text, num_threads=1))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    by_blanks = cuts_at_blanks(tokenizer.to_str())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    if not by_blanks:
        return encoded
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    ids = piece_encoder(tokenizer)
    cache = UnitCache(lambda piece: len(ids(piece)), whole_tokens(tokenizer))

    def count(text: str) -> int:
        return encoded(text) if any(s in text for s in special) else sum(cache.of(text))

    return count


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text (long); NULL and empty texts have none."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(text_counter(tokenizer_path)).astype("int64")

    return counted(text_of(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Size of each document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit``).

    One row per input row, repeated rows included; NULL texts have 0 bytes and tokens.
    """
    return docs.select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of the ``documents`` table, against a context of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
