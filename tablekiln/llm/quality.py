"""Text quality by weak supervision.

Simple rules vote for a text, against it, or abstain. Expectation-maximisation
over the votes of all texts estimates how often each rule votes which way on
good and on poor texts, and Bayes' rule turns a text's votes into the
probability that it is good. No rule decides alone, and no labels are needed.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekiln.core import quote

from .words import hash_words, windows

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
# Signs that end a word, other than those that end a sentence or a clause.
MARKS = re.compile(r"[!?*#$%&|](?!\S)")
WINDOW = 5
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_distinct long, n_capitals long, n_marks long")

# Each rule: what speaks for a text, and what against it; otherwise it abstains.
RULES = {
    "length": ("n_words >= 40", "n_words < 10"),
    "word_length": ("word_chars between 3 * n_words and 10 * n_words",
                    "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("10 * n_dup_lines <= n_lines", "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    "vocabulary": ("4 * n_distinct >= n_words", "20 * n_distinct < n_words"),
    "capitals": ("5 * n_capitals <= n_words", "2 * n_capitals > n_words"),
    "sentences": ("5 * n_marks <= n_words", "2 * n_marks > n_words"),
}
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of five that the text holds at least twice."""
    found = windows(words, WINDOW)
    _, back, counts = np.unique(found, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[back] > 1)
    if not len(starts):
        return 0
    # Overlapping windows share words: each adds at most the distance to the next one.
    return int(np.minimum(np.diff(starts), WINDOW).sum()) + WINDOW


def _measure(text: str, words: np.ndarray) -> tuple:
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    spaces = sum(map(text.count, WHITE))
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(np.unique(words)), sum(map(str.isupper, text.split())),
            len(MARKS.findall(text)))


def measures(text: Column) -> Column:
    """Counts over whole texts, as a struct; all zero for a null or empty one."""
    @F.pandas_udf(MEASURES)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = [_measure(t or "", w) for t, w in zip(texts, hash_words(texts))]
        return pd.DataFrame(rows, columns=[part.split()[0] for part in MEASURES.split(", ")])
    return run(text)


def _at(measured: str, rule: str) -> str:
    """A rule over the fields of a struct column."""
    return re.sub(r"\b(n_\w+|word_chars)\b", lambda m: f"{quote(measured)}.{m[1]}", rule)


def votes(measured: str) -> dict[str, Column]:
    """Each rule's vote on a struct column of measures: 1 for, -1 against, 0 abstains."""
    return {name: F.expr(f"case when {_at(measured, bad)} then -1 when {_at(measured, good)} then 1 else 0 end")
            for name, (good, bad) in RULES.items()}


def estimate(counts: pd.DataFrame, rounds: int = 200) -> tuple[float, dict[str, dict[int, float]]]:
    """Fit the vote model to ``counts`` (one row per vote pattern and its ``n``).

    Returns the log-odds of a good text before any vote, and each rule's
    log-odds for each vote. Without texts, every vote counts one for its side.
    """
    names = list(RULES)
    if not len(counts):
        return 0.0, {r: {-1: -1.0, 0: 0.0, 1: 1.0} for r in names}
    cast = counts[names].to_numpy()
    n = counts["n"].to_numpy(float)
    hit = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((cast == -1).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([n * (1 - good), n * good])
        share = (weight.sum(axis=1) + 1) / (n.sum() + 2)
        # One imagined text of each side and vote keeps every chance above zero.
        chance = (np.einsum("yp,prv->yrv", weight, hit) + 1) / (weight.sum(axis=1)[:, None, None] + 3)
        odds = np.log(chance[1] / chance[0])
        before = math.log(share[1] / share[0])
        new = 1 / (1 + np.exp(-np.clip(before + np.einsum("rv,prv->p", odds, hit), -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return before, {r: dict(zip((-1, 0, 1), map(float, odds[i]))) for i, r in enumerate(names)}


def fit(counted: DataFrame, counts: str) -> tuple[float, dict[str, dict[int, float]]]:
    """Estimate the vote model from the struct column ``counts`` of ``measures`` of every text.

    At most 3 ** (number of rules) vote patterns reach the driver.
    """
    patterns = counted.select(*[v.alias(k) for k, v in votes(counts).items()]).groupBy(*RULES).agg(F.count("*").alias("n"))
    return estimate(patterns.toPandas().sort_values(list(RULES)))


def judge(counted: DataFrame, model, counts: str, name: str = "quality") -> DataFrame:
    """``counted`` with a struct column ``name``: ``base_failed``, the
    ``probability`` of a good text, and ``kept``.

    ``kept`` needs a probability of at least 0.5 and no failed base rule. Null
    and empty texts have no words and fail the base rule.
    """
    before, odds = model
    total = F.lit(before)
    for rule, vote in votes(counts).items():
        total = total + F.when(vote == 1, odds[rule][1]).when(vote == -1, odds[rule][-1]).otherwise(odds[rule][0])
    failed = F.expr(_at(counts, BASE_FAILED))
    chance = 1 / (1 + F.exp(-total))
    return counted.withColumn(name, F.struct(failed.alias("base_failed"), chance.alias("probability"),
                                             (~failed & (chance >= 0.5)).alias("kept")))
