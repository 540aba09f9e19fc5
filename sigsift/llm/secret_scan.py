"""Finds passwords, keys and tokens in texts and can mask them.

Fixed patterns find the secrets that give themselves away. A linear-chain conditional
random field (CRF) adds those that only their shape and surroundings betray: it tags each
word as the begin of a secret, inside one, or outside, from its shape, the words before it
and features of the whole file, and Viterbi's algorithm picks the best tags.

Every word of a text is scored. Most words score so clearly as outside that no best path can tag
them otherwise; they cut a text into short independent chains, which are decoded exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import first_in_hash_order, read_table, text_of

KINDS = ("assign", "access", "hex", "crf")
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CLUES = (b"pass", b"secret", b"token", b"key", b"auth", b"cred", b"pwd")
# What a character adds to its word; 0 for characters that end words.
_LOWER, _UPPER, _DIGIT, _DOT, _DASH, _PLUS, _NOT_HEX = (1 << i for i in range(7))
_ADDS = np.zeros(256, dtype=np.uint8)
for _chars, _kind in (("a-z", _LOWER), ("A-Z", _UPPER), ("0-9", _DIGIT), (".", _DOT), ("/-", _DASH), ("+_", _PLUS), ("G-Zg-z+/_.-", _NOT_HEX)):
    _ADDS[[c for c in range(128) if re.match(f"[{_chars}]", chr(c))]] |= _kind
BEGIN, INSIDE, OUTSIDE = range(3)
# Allowed moves: inside only follows begin or inside.
_MOVES = np.array([[0, 0, 0], [0, 0, 0], [0, -np.inf, 0]])

Span = tuple[str, int, int]


def known_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end), in order of start, then kind."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the text: their places (start, end), line numbers and features (word, feature)."""
    raw = text.encode("latin-1", "replace")  # one byte per code point; words are ASCII
    codes = np.frombuffer(raw, dtype=np.uint8)
    adds = _ADDS[codes]
    places = np.flatnonzero(np.diff(adds != 0, prepend=False, append=False)).reshape(-1, 2)
    start, n = places[:, 0], places[:, 1] - places[:, 0]
    line = np.searchsorted(np.flatnonzero(codes == ord("\n")), start)
    if not len(start):
        return places, line, np.zeros((0, N_FEATURES))
    has, digits = np.bitwise_or.reduceat(adds, start), np.add.reduceat((adds & _DIGIT) != 0, start, dtype=np.int64)
    many = np.zeros(len(start), dtype=bool)
    for i in np.flatnonzero(n >= 10):
        many[i] = len(set(raw[places[i, 0] : places[i, 1]])) >= 10
    lead = np.full(len(start), ord(" "), dtype=np.uint8)  # the last of three characters in front that is no blank
    padded = np.concatenate([np.full(3, ord(" "), dtype=np.uint8), codes])
    for back in range(3):
        lead = np.where(lead == ord(" "), padded[start + 2 - back], lead)
    small, clue = raw.lower(), np.zeros(len(start) + 2, dtype=bool)
    clues = [m.start() for word in _CLUES if word in small for m in re.finditer(word, small)]
    clue[np.searchsorted(start, clues, "right") + 1] = True
    same = np.concatenate([[-1, -1], line])  # lines of the words before
    case = has & (_LOWER | _UPPER)
    features = [
        n > 0, n >= 8, n >= 12, n >= 16, n >= 24, n >= 40,
        case == 0, digits > 0, digits * 4 > n, digits * 2 > n, many,
        case == _LOWER, case == _UPPER, (case == 0) | (case == _LOWER | _UPPER),
        has & _DOT != 0, has & _DASH != 0, has & _NOT_HEX == 0,
        (lead == ord("=")) | (lead == ord(":")), (lead == ord("'")) | (lead == ord('"')),
        clue[1:-1] & (same[1:-1] == line), clue[:-2] & (same[:-2] == line),
        *(np.full(len(start), of_file) for of_file in (b"{" in raw or b";" in raw, b"=" in raw, bool(clues))),
    ]
    return places, line, np.array(features, dtype=float).T


N_FEATURES = 24


def chains(text: str) -> list[tuple[list[tuple[int, int]], np.ndarray]]:
    """The words of each line that has any: their places and features (word, feature)."""
    places, line, features = words_of(text)
    cuts = np.flatnonzero(np.diff(line)) + 1
    return [([*map(tuple, p.tolist())], f) for p, f in zip(np.split(places, cuts), np.split(features, cuts)) if len(p)]


@dataclass(frozen=True)
class SecretTagger:
    """Weights of the CRF: per feature and tag, and per pair of neighbouring tags."""

    emit: np.ndarray
    move: np.ndarray

    def tags(self, features: np.ndarray) -> list[int]:
        """The best tags of one chain, by Viterbi's algorithm. Both ends border on outside words."""
        scores, moves = features @ self.emit, self.move + _MOVES
        best, back = moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tag = int((best + moves[:, OUTSIDE]).argmax())
        path = [tag]
        for step in reversed(back):
            path.append(tag := int(step[tag]))
        return path[::-1]

    def undecided(self, features: np.ndarray) -> np.ndarray:
        """Whether a best path may tag each word as part of a secret.

        Any path through a secret word can be led outside there, and begin anew at the next word
        if that was inside. Where this always gains, the word is outside.
        """
        scores, moves = features @ self.emit, self.move + _MOVES
        inside_next = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], 0.0)
        loss = np.full(len(scores), -np.inf)
        for tag in (BEGIN, INSIDE):
            after = max(moves[tag, to] - moves[OUTSIDE, to] for to in (BEGIN, OUTSIDE))
            anew = moves[tag, INSIDE] - moves[OUTSIDE, BEGIN] + (moves[INSIDE] - moves[BEGIN]).max()
            before = (moves[:, tag] - moves[:, OUTSIDE]).max()
            loss = np.maximum(loss, scores[:, tag] - scores[:, OUTSIDE] + before + np.maximum(after, anew + inside_next))
        return loss > -1e-9

    def spans(self, text: str) -> list[Span]:
        """Secrets that the tags find."""
        places, line, features = words_of(text)
        at = np.flatnonzero(self.undecided(features))
        spans: list[Span] = []
        for run in np.split(at, np.flatnonzero((np.diff(at) > 1) | (np.diff(line[at]) > 0)) + 1) if len(at) else []:
            for (start, end), tag in zip(places[run].tolist(), self.tags(features[run]), strict=True):
                if tag == BEGIN:
                    spans.append(("crf", start, end))
                elif tag == INSIDE:
                    spans[-1] = ("crf", spans[-1][1], end)
        return spans


def _truth(text: str, places: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Tags of the words by the fixed patterns; of an assignment, only the value is secret."""
    tags = np.full(len(places), OUTSIDE)
    secret = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in secret + [s[1:] for s in known_spans(text) if s[0] != "assign"]:
        first, last = np.searchsorted(places[:, 1], start, "right"), np.searchsorted(places[:, 0], end)
        new = tags[first:last] == OUTSIDE
        tags[first:last][new] = INSIDE
        if len(new) and new[0]:
            tags[first] = BEGIN
    first = np.diff(line, prepend=-1) > 0
    broken = (tags == INSIDE) & (first | (np.roll(tags, 1) == OUTSIDE))
    return np.where(broken, BEGIN, tags)


def train_tagger(texts: list[str], rounds: int = 60, rate: float = 0.3, longest: int = 100) -> SecretTagger:
    """Fits the CRF to all words of ``texts``, taking what the fixed patterns find there as the truth.

    Maximises the conditional likelihood with a small ridge penalty; expected counts come from
    the forward-backward recursion, which takes one step in all lines at once. Lines of more than
    ``longest`` words are fitted in pieces. Steps are scaled per weight, as secrets are rare.
    """
    powers = 1 << np.arange(N_FEATURES)
    codes, tags, sizes = [np.array([], dtype=np.int64)], [np.array([], dtype=np.int64)], [np.array([], dtype=np.int64)]
    for text in texts:
        places, line, features = words_of(text)
        lengths = np.unique(line, return_counts=True)[1]
        codes.append((features @ powers).astype(np.int64))
        tags.append(_truth(text, places, line))
        sizes += [np.minimum(longest, n - np.arange(0, n, longest)) for n in lengths]
    codes, tags, sizes = map(np.concatenate, (codes, tags, sizes))
    emit, move = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    emit[0, OUTSIDE] = 3.0
    if not len(codes):
        return SecretTagger(emit, move)
    # Words by their number in the piece, longest pieces first: step t holds the first ``active[t]`` pieces.
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = [int(np.searchsorted(-sizes, -t)) for t in range(sizes[0] + 1)]
    at = np.concatenate([begins[:n] + t for t, n in enumerate(active[:-1])])
    tags, (kinds, kind) = tags[at], np.unique(codes[at], return_inverse=True)
    rows = (kinds[:, None] & powers != 0).astype(float)
    offset = np.concatenate([[0], np.cumsum(active)])
    before = np.concatenate([np.arange(n) + offset[t] for t, n in enumerate(active[1:])])  # of all words but the first
    last = np.concatenate([np.arange(b, a) + offset[t] for t, (a, b) in enumerate(zip(active, active[1:]))])
    first, later = slice(0, active[0]), slice(active[0], None)
    tags = np.where((np.arange(len(tags)) < active[0]) & (tags == INSIDE), BEGIN, tags)
    seen = [np.zeros((len(kinds), 3)), np.zeros((3, 3))]
    np.add.at(seen[0], (kind, tags), 1)
    for pair in ((OUTSIDE, tags[first]), (tags[before], tags[later]), (tags[last], OUTSIDE)):
        np.add.at(seen[1], pair, 1)
    speed, size = np.zeros((N_FEATURES + 3, 3)), np.zeros((N_FEATURES + 3, 3))
    for step in range(1, rounds + 1):
        scores, moves = rows @ emit, np.exp(move + _MOVES)
        here = np.exp(scores - scores.max(axis=1, keepdims=True))[kind]
        ahead, behind = np.empty_like(here), np.empty_like(here)
        ahead[first] = moves[OUTSIDE] * here[first]
        behind[last] = moves[:, OUTSIDE]
        for t, n in enumerate(active[1:-1], 1):
            now = (ahead[offset[t - 1] : offset[t - 1] + n] @ moves) * here[offset[t] : offset[t] + n]
            ahead[offset[t] : offset[t] + n] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(active) - 2, 0, -1):
            now = (here[offset[t] : offset[t + 1]] * behind[offset[t] : offset[t + 1]]) @ moves.T
            behind[offset[t - 1] : offset[t - 1] + active[t]] = now / now.sum(axis=1, keepdims=True)
        chance = ahead * behind
        chance /= chance.sum(axis=1, keepdims=True)
        sums = np.stack([np.bincount(kind, chance[:, tag], len(kinds)) for tag in range(3)], axis=1)
        from_, to = ahead[before], here[later] * behind[later]
        pairs = moves * ((from_ / ((from_ @ moves) * to).sum(axis=1, keepdims=True)).T @ to)
        pairs[OUTSIDE] += chance[first].sum(axis=0)
        pairs[:, OUTSIDE] += chance[last].sum(axis=0)
        up = np.concatenate([rows.T @ (seen[0] - sums), seen[1] - pairs]) - 0.1 * np.concatenate([emit, move])
        speed, size = 0.8 * speed + 0.2 * up, 0.95 * size + 0.05 * up**2
        change = rate * speed / (1 - 0.8**step) / (np.sqrt(size / (1 - 0.95**step)) + 1e-9)
        emit, move = emit + change[:N_FEATURES], move + change[N_FEATURES:]
    return SecretTagger(emit, move)


def fit_tagger(docs: DataFrame, max_rows: int = 2000) -> SecretTagger:
    """Trains on at most ``max_rows`` documents with digits, the first in hash order."""
    sample = first_in_hash_order(docs.where(F.col("text").rlike("[0-9]")).select("text"), "text", max_rows).distinct()
    return train_tagger(sorted(r.text for r in sample.collect()))


def all_spans(text: str, tagger: SecretTagger) -> list[Span]:
    """Known spans and those the tagger adds outside of them, by start, then kind."""
    known = known_spans(text)
    added = [s for s in tagger.spans(text) if not any(a < s[2] and s[1] < b for _, a, b in known)]
    return sorted(known + added, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: str | Column, tagger: SecretTagger) -> Column:
    """Secrets of each text as an array of (kind, start, end): code points, end exclusive."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in all_spans(t, tagger)])

    return found(text_of(text))


def mask(text: str, tagger: SecretTagger, put: str = "[SECRET]") -> str:
    """``text`` with every secret replaced; overlapping ones are replaced together."""
    parts, at = [], 0
    for _, start, end in all_spans(text, tagger):
        if start >= at:
            parts += [text[at:start], put]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, counted anew.

    All rows stay, in their columns; NULL texts stay NULL.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else mask(t, tagger))

    done = docs.withColumn("text", masked("text"))
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def _joined(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts per fixed pattern, their digest, and all spans as text.

    Spans read kind:start:end, comma-joined; ``base_sha256`` covers those of the fixed patterns.
    One row per input row, repeated rows included; NULL and empty texts have no secrets.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets("text", fit_tagger(docs)).alias("all"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter("all", lambda s: s["kind"] != KINDS[3])
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined("all").alias("spans"))
