"""Document quality by weak supervision.

Each rule looks at one measured property of a text and votes good, votes bad or abstains.
No rule decides alone: expectation-maximisation over the votes of all documents estimates
how often each rule gives each vote on good and on bad documents, and a document is kept
if its posterior probability of being good is at least one half. Hard limits on length
and repetition come first.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import fresh_name, read_table, text_of
from sigsift.session import materialize

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_emphasis long"
SYMBOLS = "#*$%&|<>"
_NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_NOT_MARKS = bytes(b for b in range(256) if b <= 32 or b >= 127 or chr(b).isalnum())

# What each rule measures, voting good up to the first limit and bad from the second.
# Several rules see each common defect from different sides, which is what tells EM whom to trust.
RULES = (
    ("n_symbols / nullif(n_words, 0)", 0.05, 0.25),
    ("n_marks / nullif(word_chars, 0)", 0.06, 0.09),  # ASCII characters that are neither letters nor digits
    ("n_upper / nullif(word_chars, 0)", 0.15, 0.4),
    ("n_emphasis / nullif(n_words, 0)", 0.05, 0.3),
    ("n_repeat_words / nullif(n_words, 0)", 0.2, 0.4),
)


def measure_text(text: str) -> tuple[int, ...]:
    """The MEASURES of one text. Words end at ASCII white space."""
    data = text.encode()
    words = data.split()
    n = len(words)
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        seen = Counter(triples)
        again = np.array([seen[t] > 1 for t in triples])
        covered = np.zeros(n, dtype=bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        repeated = int(covered.sum())
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    blanks = len(data) - sum(map(len, words))
    upper, marks = len(data.translate(None, _NOT_CAPITALS)), len(data.translate(None, _NOT_MARKS))
    symbols, emphasis = sum(map(text.count, SYMBOLS)), text.count("!") + text.count("?")
    return n, len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated, upper, marks, emphasis


def measures(text: str | Column) -> Column:
    """The MEASURES of each text as a struct; NULL counts as the empty text."""

    @F.pandas_udf(MEASURES)
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = np.array([measure_text(t) for t in texts], dtype=np.int64).reshape(-1, 8)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measured(text_of(text))


def fails_limits(m: str) -> Column:
    """Whether the struct column ``m`` breaks a hard limit: under 50 words, or over half of them repeated."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


@dataclass
class VoteModel:
    """What EM has learnt: the share of good documents and P(vote | class) per rule."""

    good_share: float
    likelihood: np.ndarray  # rule, class (bad, good), vote (bad, abstain, good)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """P(good) of each row of ``votes`` (-1 bad, 0 abstain, 1 good per rule)."""
        logs = np.log([1 - self.good_share, self.good_share]) + sum(
            np.log(self.likelihood[r][:, votes[:, r] + 1]).T for r in range(votes.shape[1])
        )
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> VoteModel:
    """EM over distinct vote patterns and how many documents show each.

    It starts from the view that any vote against a document makes it bad. Half a
    document is added to every count, so that no vote becomes impossible.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        likelihood = np.stack([[[(w * (votes[:, r] == v)).sum() + 0.5 for v in (-1, 0, 1)] for w in weight] for r in range(votes.shape[1])])
        likelihood /= likelihood.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 0.5) / (counts.sum() + 1)
        model = VoteModel(float(share), likelihood)
        good = model.posterior(votes)
    return model


def vote_code(m: str) -> Column:
    """The rules' votes on the struct column ``m`` as digits to base 3 (0 bad, 1 abstain, 2 good)."""
    code = F.lit(0)
    for i, (measure, low, high) in enumerate(RULES):
        value = F.expr(re.sub(r"\b(n_\w+|word_chars)", rf"{m}.\1", measure))
        code += F.when(value <= low, 2).when(value >= high, 0).otherwise(1) * 3**i
    return code


def judge(docs: DataFrame, columns: list[str]) -> tuple[DataFrame, str]:
    """``columns`` of every row of ``docs`` beside a struct: its measures, base_failed, quality and kept.

    Returns the frame and the struct's name. ``quality`` is the posterior probability that
    the document is good. Vote patterns (at most 3 to the number of rules) are counted over
    all documents; only those counts reach the driver.
    """
    m = fresh_name(docs, "measured")
    measured = materialize(docs.select(*columns, measures("text").alias(m)), "measured")
    code = vote_code(m)
    found = measured.groupBy(code.alias("code")).count().toPandas()
    patterns = np.arange(3 ** len(RULES))[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1
    seen = found["code"].to_numpy(dtype=int)
    quality = fit_votes(patterns[seen], found["count"].to_numpy()).posterior(patterns)
    own = [F.expr(f"{m}.{c.split()[0]}").alias(c.split()[0]) for c in MEASURES.split(", ")]
    posterior = F.element_at(F.array(*map(F.lit, quality.tolist())), code + 1)
    judged = measured.withColumn(m, F.struct(*own, fails_limits(m).alias("base_failed"), posterior.alias("quality")))
    return judged.withColumn(m, F.col(m).withField("kept", ~F.col(f"{m}.base_failed") & (F.col(f"{m}.quality") >= 0.5))), m


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the limits and are judged good, with their own columns."""
    judged, m = judge(docs, docs.columns)
    return judged.where(f"{m}.kept").drop(m)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every row of the ``documents`` table; texts without words fail the limits."""
    judged, m = judge(read_table(spark, data_dir, "documents"), ["doc_id"])
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
    return judged.select("doc_id", *(f"{m}.{c}" for c in shown))
