"""Finds periodic runs of words: phrases that repeat back to back.

A run is a stretch of words with period p (words p apart are equal) that covers at least two
periods and that no neighbouring word extends. Runs come from squares, a phrase followed by
itself, and squares are caught as words are appended:

- Every block of 2^k words becomes a catcher once it is complete. It watches the words appended
  up to four block lengths later for its own content, by comparing the hash of the latest 2^k
  words with its own. A square of period p holds such a block for the k that fits p, so each
  catcher looks for periods of one size only, and all catchers together do O(n log n) work.
- A catch says how far apart the equal words lie. Comparing words outwards from there gives
  the whole run. Later squares of that run merge into it instead of being followed again.

Numpy evaluates all catchers of one block size at once, over many texts laid end to end with
unique marks between them. Words are compared exactly, so hashes never decide a result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from sigsift.llm.frames import text_of

LEAST_WORDS = 12
WORDS_AT_ONCE = 200_000
CELLS_AT_ONCE = 1 << 20
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _equal_ahead(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` and from ``j`` > ``i`` on are equal; the array ends in a unique mark."""
    done, width = 0, 16
    while True:
        later = words[j + done : j + done + width]
        differ = words[i + done : i + done + len(later)] != later
        if differ.any():
            return done + int(differ.argmax())
        done, width = done + width, 2 * width


def _periods(block: int, least: int) -> range:
    """The periods that blocks of this length are responsible for.

    In a run of period p at least m = max(least - p, p) words equal the one p words later, and m
    equal words in a row hold a whole aligned block if it has at most (m + 1) / 2 words.
    """
    fits = [p for p in range(1, max(4 * block, least)) if 2 * block - 1 <= max(least - p, p) < 4 * block - 1]
    return range(fits[0], fits[-1] + 1) if fits else range(0)


def _catches(hashes: np.ndarray, block: int, periods: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of complete blocks and the distances at which their hash comes again, in order."""
    own = hashes[::block]
    ahead = np.concatenate([hashes, np.zeros(periods.stop + block, dtype=np.uint64)])
    windows = sliding_window_view(ahead, len(periods))[periods.start :: block]
    step = max(1, CELLS_AT_ONCE // len(periods))
    for first in range(0, len(own), step):
        block_no, shift = np.nonzero(windows[first : first + step][: len(own) - first] == own[first : first + step, None])
        yield (block_no + first) * block, shift + periods.start


def find_runs(words: np.ndarray, longest: int, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words, by start and period.

    ``words`` numbers the words of one or more texts of at most ``longest`` words each. Equal
    words have equal numbers; every text is followed by a number found nowhere else.
    """
    periods_of_run: dict[tuple[int, int], int] = {}
    inside_until, inside_period = np.zeros(len(words), dtype=np.int64), np.ones(len(words), dtype=np.int64)
    backwards = words[::-1]
    hashes, block = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while longest >= least and (block < least or 4 * block - 2 <= longest):  # larger blocks fit no period
        periods = _periods(block, least)
        followed: dict[int, int] = {}
        for starts, distances in _catches(hashes, block, periods) if periods else ():
            known = (inside_until[starts] >= starts + distances + block) & (distances % inside_period[starts] == 0)
            for start, period in zip(starts[~known].tolist(), distances[~known].tolist()):
                if start < followed.get(period, 0):
                    continue
                equal = _equal_ahead(words, start, start + period)
                followed[period] = start + max(equal, 1)
                if not equal:
                    continue
                # The array read backwards ends without a mark, so stop at its first word.
                before = _equal_before(backwards, len(words) - start, period)
                first, end = start - before, start + equal + period
                if end - first < max(least, 2 * period):
                    continue
                periods_of_run[first, end] = min(period, periods_of_run.get((first, end), period))
                until, inner = inside_until[first:end], inside_period[first:end]
                better = (until < end) | ((until == end) & (inner > period))
                until[better], inner[better] = end, period
        if len(hashes) <= block:
            break
        mixed = hashes[:-block] * np.uint64(0xBF58476D1CE4E5B9) + (hashes[block:] ^ (hashes[block:] >> np.uint64(29)))
        hashes, block = mixed ^ (mixed >> np.uint64(32)), 2 * block
    return sorted((first, end - first, period) for (first, end), period in periods_of_run.items())


def _equal_before(backwards: np.ndarray, i: int, period: int) -> int:
    """How many words before a position, ``i`` from the end, equal those ``period`` later."""
    done, width = 0, 16
    while True:
        earlier = backwards[i + done : i + done + width]
        differ = backwards[i - period + done : i - period + done + len(earlier)] != earlier
        if differ.any():
            return done + int(differ.argmax())
        if len(earlier) < width:
            return done + len(earlier)
        done, width = done + width, 2 * width


def _search(texts: list[list[bytes]], least: int) -> list[dict]:
    """The runs and the collapsed text of each text, given as its words."""
    numbers: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes + 1)
    line = np.empty(int(ends[-1]), dtype=np.int64)
    for mark, (words, end) in enumerate(zip(texts, ends.tolist())):
        line[end - 1 - len(words) : end - 1] = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
        line[end - 1] = mark
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for start, length, period in find_runs(line, int(sizes.max()), least):
        text_no = int(np.searchsorted(ends, start, side="right"))
        found[text_no].append((start - int(ends[text_no] - sizes[text_no] - 1), length, period))
    out = []
    for text_no, words in enumerate(texts):
        runs = found.get(text_no, [])
        if runs:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append({
            "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
            "collapsed": b" ".join(words).decode(),
        })
    return out


def periodic_runs(text: str | Column, least_words: int = LEAST_WORDS) -> Column:
    """The runs of each text, and the text without their repetitions, as a struct.

    ``runs`` holds start (word number from 0), length and smallest period in words of every run
    of at least ``least_words`` words, by start and period. ``collapsed`` joins the words that
    stay with single blanks: only the first period of each run does. Words end at ASCII white
    space. NULL, empty and blank texts have no runs and collapse to the empty text.
    """

    @F.pandas_udf(FOUND)
    def searched(texts: pd.Series) -> pd.DataFrame:
        out: list[dict] = []
        held: list[list[bytes]] = []
        size = 0
        for text in texts:
            held.append(text.encode().split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                out += _search(held, least_words)
                held, size = [], 0
        out += _search(held, least_words) if held else []
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    return searched(text_of(text))


def run_summary(found: str) -> list[Column]:
    """Describes the struct column ``found`` of ``periodic_runs`` in plain columns.

    n_runs; start, length, period and exponent_milli (length / period in thousandths) of the
    longest run, the first of equals, NULL if there is none; runs_sha256 over one line
    ``start,length,period`` per run, and collapsed_sha256 over the collapsed text.
    """
    runs = F.col(f"{found}.runs")
    best = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return [
        F.size(runs).cast("long").alias("n_runs"),
        (-best.start).alias("start"),
        best.length.alias("length"),
        (-best.period).alias("period"),
        F.floor(-1000 * best.length / best.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col(f"{found}.collapsed"), 256).alias("collapsed_sha256"),
    ]
