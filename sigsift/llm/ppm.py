"""Scores texts with prediction by partial matching (PPM), trained on the corpus itself.

A byte is predicted from the up to five bytes in front of it, across words, so the order of
words counts. Where training never saw the byte in that context, the model pays for an escape
(method C: as likely as there are distinct bytes in the context) and goes on with the next
shorter context, leaving out the bytes that the longer one has already ruled out. A text is
its lower-cased words, each closed by a blank, and an end mark.

Documents are dealt into blocks of bounded size. Each block reports the distinct words and
contexts it needs with their training counts. Counts are added up over all blocks; contexts
with the same last two bytes meet in one task, which holds their part of the trie. The
answers go back only to the blocks that asked, so that no task or driver ever holds the
whole vocabulary or trie.

A byte together with its context fits into one 64-bit number, so predictions stay numbers from
end to end. A part of the trie is a sorted array of such numbers per context length, and all
predictions of a part are answered at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import crc32_mod, read_table, text_of
from sigsift.session import materialize

ORDER = 5
PREDICTIONS_AT_ONCE = 1_000_000
ANSWERS_AT_ONCE = 200_000
TEXT_AT_ONCE = 1 << 20
END = b"\n"  # the token that closes a text; no word holds it
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, known_logs double, score double"


def tokens_of(text: str) -> list[bytes]:
    """Words of the text, ending at ASCII white space, with A-Z lower-cased, then the end mark."""
    return [*text.encode().lower().split(), END]


def predictions(tokens: list[bytes]) -> np.ndarray:
    """What PPM predicts for a text: each byte after its context, packed into one number.

    The lower six bytes hold the context and the byte, the one above them their length.
    """
    text = np.frombuffer(b" " + b" ".join(tokens), dtype=np.uint8).astype(np.uint64)
    numbers = text | np.minimum(np.arange(1, len(text) + 1), ORDER + 1).astype(np.uint64) << np.uint64(8 * (ORDER + 1))
    for back in range(1, ORDER + 1):
        numbers[back:] |= text[:-back] << np.uint64(8 * back)
    return numbers[1:]


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order, and the sum of their ``counts``."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    return keys[first], np.add.reduceat(counts, np.flatnonzero(first)).astype(np.int64)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in the sorted ``keys``; 0 for those it lacks."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _look_up_once(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, all of which the sorted ``keys`` hold; equal ones are looked up once, in order."""
    order = np.argsort(wanted)
    ordered = wanted[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    found = values[np.searchsorted(keys, ordered[first])]
    result = np.empty(len(wanted), dtype=values.dtype)
    result[order] = np.repeat(found, np.diff(first, append=len(wanted)))
    return result


class Level:
    """Byte counts after all contexts of ``order`` bytes: distinct (context, byte) numbers and their counts."""

    def __init__(self, order: int, entries: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self._mask = np.uint64((1 << 8 * (order + 1)) - 1)
        self.entries, self.counts = entries, counts
        contexts = entries >> np.uint64(8)
        self.contexts, self.totals = _sums(contexts, counts)
        self.distinct = _sums(contexts, np.ones(len(entries)))[1]
        # How often the bytes seen after a context follow the context that is shorter by one.
        self.shared = _sums(contexts, shorter.count(entries))[1] if shorter else self.totals

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often each prediction's byte follows its context."""
        return _look_up(self.entries, self.counts, numbers & self._mask)

    def of_context(self, values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The entry of ``totals``, ``distinct`` or ``shared`` for each prediction's context."""
        return _look_up(self.contexts, values, (numbers & self._mask) >> np.uint64(8))


def levels(numbers: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> list[Level]:
    """The trie of the given predictions, shortest contexts first.

    ``pairs`` counts how often each byte (column) follows each byte (row) in all of the
    training text; longer contexts are counted from ``numbers``.
    """
    trie: list[Level] = []
    length = numbers >> np.uint64(8 * (ORDER + 1))
    for order in range(ORDER + 1):
        if order < 2:
            table = pairs.sum(axis=0) if order == 0 else pairs.ravel()
            entries = np.flatnonzero(table)
            sums = table[entries]
        else:
            known = (counts > 0) & (length > order)
            entries, sums = _sums(numbers[known] & np.uint64((1 << 8 * (order + 1)) - 1), counts[known])
        trie.append(Level(order, entries.astype(np.uint64), sums, trie[-1] if trie else None))
    return trie


def log_probabilities(numbers: np.ndarray, trie: list[Level]) -> np.ndarray:
    """Log-probability (base 10) of the last byte of each prediction after its context.

    Bytes seen after a context are also seen after all shorter ones, so what a context rules out
    in the next shorter one is known from their shared counts.
    """
    length = (numbers >> np.uint64(8 * (ORDER + 1))).astype(np.int64)
    result, done = np.zeros(len(numbers)), np.zeros(len(numbers), dtype=bool)
    ruled_out = np.zeros((2, len(numbers)), dtype=np.int64)  # distinct bytes, and their count one level down
    for order in range(ORDER, -1, -1):
        level = trie[order]
        distinct = np.where(length > order, level.of_context(level.distinct, numbers), 0)
        open_, seen = ~done & (distinct > 0), level.count(numbers)
        left = distinct - ruled_out[0]
        total = level.of_context(level.totals, numbers) - ruled_out[1] + left
        hit, escape = open_ & (seen > 0), open_ & (seen == 0) & (left > 0)
        result[hit] += np.log10(seen[hit] / total[hit])
        result[escape] += np.log10(left[escape] / total[escape])
        done |= hit
        ruled_out = np.where(distinct > 0, [distinct, level.of_context(level.shared, numbers)], ruled_out)
    return result - np.where(done, 0.0, np.log10(256 - np.where(done, 0, ruled_out[0])))


def tokens_in_parts(docs: pa.Table) -> Iterator[tuple[list[bool], list[list[bytes]], pa.Array]]:
    """Texts of about TEXT_AT_ONCE bytes at a time: whether each is held out, its tokens, and all tokens in a row.

    The tables of a block stay in Arrow's memory, where they came in; only a part becomes Python objects.
    """
    ends = np.cumsum(pc.binary_length(docs["text"]).to_numpy(), dtype=np.int64)
    for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // TEXT_AT_ONCE)) + 1):
        rows = docs.slice(part[0], len(part))
        texts = [tokens_of(text) for text in rows["text"].to_pylist()]
        yield rows["held_out"].to_pylist(), texts, pa.array([token for tokens in texts for token in tokens], pa.binary())
        pa.default_memory_pool().release_unused()  # Arrow would keep what earlier parts took


def block_needs(docs: pa.Table) -> pa.Table:
    """Distinct words and predictions of a block with their training counts, one of both per row.

    Those of held-out texts are asked for with a count of 0.
    """
    words = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    numbers, counts = np.array([], dtype=np.uint64), np.array([], dtype=np.int64)
    for held, texts, tokens in tokens_in_parts(docs):
        uses = np.repeat(~np.array(held), [*map(len, texts)]).astype(np.int64)
        words = pa.concat_tables([words, pa.table({"word": tokens, "n": uses})])
        words = words.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        found = [(numbers, counts)]
        for out in set(held):
            new = np.concatenate([predictions(text) for text, own in zip(texts, held, strict=True) if own == out])
            new, n = np.unique(new, return_counts=True)
            found.append((new, n * int(not out)))
        numbers, counts = _sums(*map(np.concatenate, zip(*found, strict=True)))

    def needs(word: pa.Array, prediction: np.ndarray, n: pa.Array) -> pa.Table:
        return pa.table([pa.repeat(docs["block"][0], len(word)), word, prediction, n], ["block", "word", "prediction", "n"])

    return pa.concat_tables([
        needs(words["word"], np.zeros(len(words), dtype=np.int64), words["n"]),
        needs(pa.nulls(len(numbers), pa.binary()), numbers.astype(np.int64), pa.array(counts)),
    ])


def block_scores(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over the tokens and bytes of each document of a block, from the values of all it needs."""
    is_word = pc.is_valid(answers["word"])
    words, numbers = answers.filter(is_word), answers.select(["prediction", "value"]).filter(pc.invert(is_word))
    counts, words = np.log10(words["value"].to_numpy() + 1), words["word"].combine_chunks()
    known = numbers["prediction"].to_numpy()
    order = np.argsort(known)
    known, logs = known[order], numbers["value"].to_numpy()[order]
    del numbers, order
    sums = []
    for held, texts, tokens in tokens_in_parts(docs):
        tokens = tokens.dictionary_encode()
        at = pc.index_in(words, tokens.dictionary)  # hashes the few words of this part, not all of the block
        of_words = np.zeros(len(tokens.dictionary))
        of_words[at.drop_null().to_numpy()] = counts[at.is_valid().to_numpy(zero_copy_only=False)]
        of_tokens = np.split(of_words[tokens.indices.to_numpy()], np.cumsum([*map(len, texts)])[:-1])
        numbers = [predictions(text).astype(np.int64) for text in texts]
        ends = np.cumsum([*map(len, numbers)])[:-1]
        of_bytes = np.split(_look_up_once(known, logs, np.concatenate(numbers)), ends)
        for out, own, found in zip(held, of_tokens, of_bytes, strict=True):
            sums.append((out, len(own), int((own > 0).sum()), float(own.sum()), float(found.sum())))
    names = [c.split()[0] for c in SCORE_SCHEMA.split(", ")]
    return pa.table([docs["doc_id"].cast(pa.int64()), *map(pa.array, zip(*sums, strict=True))], names)


def context_values(totals: DataFrame) -> DataFrame:
    """Log-probability (value) of every prediction in ``totals`` (prediction, n)."""
    pair = F.col("prediction").bitwiseAND(0xFFFF)
    table = np.zeros((256, 256), dtype=np.int64)
    for row in totals.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).collect():  # at most 65,536 pairs of bytes
        table[row.pair >> 8, row.pair & 255] = row.n

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def answers(rows: pd.DataFrame) -> pd.DataFrame:
            numbers = rows["prediction"].to_numpy().astype(np.uint64)
            trie = levels(numbers, rows["n"].to_numpy(), table)
            parts = np.split(numbers, range(ANSWERS_AT_ONCE, len(numbers), ANSWERS_AT_ONCE))
            return pd.DataFrame({"prediction": rows["prediction"], "value": np.concatenate([log_probabilities(part, trie) for part in parts])})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= PREDICTIONS_AT_ONCE and batch["tail"].iloc[0] != batch["tail"].iloc[-1]:
                last = batch["tail"] == batch["tail"].iloc[-1]  # more of these contexts may follow
                held[-1] = batch[~last]
                yield answers(pd.concat(held))
                held = [batch[last]]
        if held:
            yield answers(pd.concat(held))

    tail = F.shiftright("prediction", 8).bitwiseAND(0xFFFF)
    by_tail = totals.select("prediction", "n", tail.alias("tail")).repartition("tail").sortWithinPartitions("tail")
    return by_tail.mapInPandas(scored, "prediction long, value double")


def score_texts(docs: DataFrame, held_out, block_bytes: int = 32 << 20) -> DataFrame:
    """Scores every row of ``docs``, learning from those for which ``held_out`` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10-probability under add-one word counts) and score (under PPM). One row
    per input row; NULL and empty texts hold only the end mark. Larger blocks repeat fewer words and
    contexts of others; one of the default size takes about 300 MB of its task.
    """
    rows = docs.select("doc_id", text_of("text").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    needs = materialize(rows.groupBy("block").applyInArrow(block_needs, "block int, word binary, prediction long, n long"), "ppm-needs")
    of_words, of_contexts = needs.where("word IS NOT NULL"), needs.where("word IS NULL")
    words = materialize(of_words.groupBy("word").agg(F.sum("n").alias("n")), "ppm-words")
    trained = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    contexts = materialize(of_contexts.groupBy("prediction").agg(F.sum("n").alias("n")), "ppm-contexts")
    known_words = of_words.select("block", "word", "prediction").join(words.select("word", F.col("n").cast("double").alias("value")), "word")
    known_contexts = of_contexts.select("block", "word", "prediction").join(context_values(contexts), "prediction")
    answers = known_words.unionByName(known_contexts)
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(block_scores, SCORE_SCHEMA)
    base = F.col("known_logs") - F.col("n_tokens") * F.log10(F.lit(float(trained[0] + trained[1] + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(trained[0]).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PPM scores of the ``documents`` table; rows with crc32(doc_id) modulo 7 of 2 are held out."""
    return score_texts(read_table(spark, data_dir, "documents"), crc32_mod("doc_id", 7) == 2)
