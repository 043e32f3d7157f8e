"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of words that are common in toxic texts, how close
those stand to second-person pronouns, and rates of capitals, punctuation and
disguised spelling. The word list is learned from labelled texts in any
language: whole words and word beginnings, each with its log-odds. Isotonic
regression turns the trees' output into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekiln.core import checkpoint_table, col, unique_name

SAMPLE = 12_000
LEXICON = 5_000
STEMS = (4, 5, 6, 7)
NEAR = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine euch euer ihr "
                          "tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split())
# Digits and signs that stand for letters in disguised words.
LOOKALIKE = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^ \t-\r]+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_=+~/\\"
FEATURES = ["strong_hits", "strong_density", "weak_density", "highest", "distinct_strong", "near_second_person",
            "capitals", "marks", "disguised", "log_words"]


def plain(word: str) -> tuple[str, bool]:
    """A word in lower case without edge punctuation, and whether its letters were disguised."""
    bare = word.strip(EDGES).lower()
    if bare.isalpha() or not any(map(str.isalpha, bare)):
        return bare, False
    undone = "".join(filter(str.isalpha, bare.translate(LOOKALIKE)))
    return undone, not any(c in bare for c in "'’./:@") and len(undone) > 2


def stems(word: str) -> list[str]:
    """What the word list may hold for a word: the word, and its beginnings, marked by a final ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def text_features(text: str | None, weights: dict[str, float], seen: dict) -> list[float]:
    """The dense features of one whole text; ``seen`` remembers words between texts."""
    words = WORD.findall(text or "")
    strong, weak, highest, disguised, second, hits, distinct = 0, 0, 0.0, 0, [], [], set()
    for at, word in enumerate(words):
        known = seen.get(word)
        if known is None:
            bare, hidden = plain(word)
            known = (max((weights.get(s, 0.0) for s in stems(bare)), default=0.0) if bare else 0.0,
                     hidden, bare in SECOND_PERSON, bare)
            if len(seen) > 500_000:
                seen.clear()
            seen[word] = known
        weight, hidden, pronoun, bare = known
        disguised += hidden
        if pronoun:
            second.append(at)
        if weight > 0:
            highest = max(highest, weight)
            if weight >= 2.5:
                strong += 1
                hits.append(at)
                distinct.add(bare)
            else:
                weak += 1
    n = max(1, len(words))
    near = 0
    if hits and second:
        place = np.searchsorted(second, hits)
        ends = np.array([-10**9, *second, 10**9])
        near = int((np.minimum(np.abs(ends[place] - hits), np.abs(ends[place + 1] - hits)) <= NEAR).sum())
    size = max(1, len(text or ""))
    capitals = sum(map(str.isupper, text or ""))
    marks = sum((text or "").count(c) for c in "!?*#$%&")
    return [float(strong), strong / n, weak / n, highest, float(len(distinct)), near / n,
            capitals / size, marks / n, disguised / n, math.log1p(len(words))]


def _features(lexicons: list[dict[str, float]]):
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series, part: pd.Series) -> pd.Series:
        seen: list[dict] = [{} for _ in lexicons]
        return pd.Series([text_features(t, lexicons[p], seen[p]) for t, p in zip(texts, part)])
    return run


def learn_lexicons(rows: DataFrame, size: int = LEXICON) -> list[dict[str, float]]:
    """Log-odds of words and stems from ``rows(text, label, half)``.

    Three lists: without half 0, without half 1, and from all rows. Features
    for training use the list that has not seen the row.
    """
    def count(batches):
        found: dict[tuple[str, int], list[int]] = {}
        for batch in batches:
            for text, label, half in zip(batch["text"], batch["label"], batch["half"]):
                bare = {plain(w)[0] for w in set(WORD.findall(text or ""))} - {""}
                for stem in {s for w in bare for s in stems(w)}:
                    found.setdefault((stem, half), [0, 0])[label] += 1
        if found:
            yield pd.DataFrame([(s, h, c, t) for (s, h), (c, t) in found.items()],
                               columns=["stem", "half", "clean", "toxic"])

    totals = {(r["half"], r["label"]): r["n"]
              for r in rows.groupBy("half", "label").agg(F.count("*").alias("n")).collect()}
    counts = rows.mapInPandas(count, "stem string, half int, clean long, toxic long") \
        .groupBy("stem").pivot("half", [0, 1]).agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .na.fill(0)
    counts = checkpoint_table(counts.where("`0_toxic` + `1_toxic` >= 3"))
    out = []
    for halves in ((1,), (0,), (0, 1)):
        clean = sum(totals.get((h, 0), 0) for h in halves)
        toxic = sum(totals.get((h, 1), 0) for h in halves)
        t, c = (" + ".join(f"`{h}_{kind}`" for h in halves) for kind in ("toxic", "clean"))
        weight = F.expr(f"ln(({t} + 0.5D) / {toxic + 1}D) - ln(({c} + 0.5D) / {clean + 1}D)")
        best = counts.where(f"{t} >= {1 + len(halves)}").select("stem", weight.alias("weight"), F.expr(t).alias("t")) \
            .where("weight >= 1").orderBy(F.desc(F.col("weight") * F.col("t")), "stem").limit(size).collect()
        out.append({r["stem"]: r["weight"] for r in best})
    return out


class _Raw:
    """The trees' probability of the toxic class as a plain column."""

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("raw_score", vector_to_array("probability")[1])


class _Chain:
    """Fitted steps applied one after the other."""

    def __init__(self, steps) -> None:
        self.steps = steps

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df


@dataclass
class ToxicityModel:
    """A fitted scorer; ``trees`` is absent if the labels had only one class."""

    lexicon: dict[str, float]
    prior: float
    trees: _Chain | None = None

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with the probability of toxicity in ``name``.

        Whole texts are read; a null text counts as an empty one.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.prior))
        row = unique_name(docs, "row")
        packed = docs.select(F.struct(*[col(c) for c in docs.columns]).alias(row),
                             _features([self.lexicon])(col(text).cast("string"), F.lit(0)).alias("f"))
        scored = self.trees.transform(packed.select(row, *[F.col("f")[i].alias(f) for i, f in enumerate(FEATURES)]))
        chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("calibrated")))
        return scored.select(F.col(f"`{row}`.*"), chance.alias(name))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id",
        sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the texts of about ``sample`` rows of ``labels`` of each class, drawn by a hash of the id.

    Rows without a 0/1 label are left out. The drawn ids are few, so they are
    broadcast and no text moves for the join.
    """
    rows = labels.select(col(doc_id).alias("doc_id"), col(label).cast("int").alias("label")) \
        .where("label in (0, 1)").dropDuplicates(["doc_id"])
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return ToxicityModel({}, float(counts.get(1, 0) > 0) if total else 0.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = F.when(F.col("label") == 1, min(1.0, sample / counts[1])).otherwise(min(1.0, sample / counts[0]))
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(10))
    drawn = rows.where(draw < share * (1 << 20)).withColumn("part", part) \
        .withColumn("half", (F.col("part") % 2).cast("int"))
    chosen = checkpoint_table(docs.select(col(doc_id).alias("doc_id"), col(text).cast("string").alias("text"))
                              .join(F.broadcast(drawn), "doc_id"))
    # A drawn row stands for as many rows as its class has in the table.
    weight = F.when(F.col("label") == 1, max(1.0, counts[1] / sample)).otherwise(max(1.0, counts[0] / sample))
    lexicons = learn_lexicons(chosen)
    table = checkpoint_table(chosen.select(
        F.col("label").cast("double").alias("label"), "part", weight.alias("weight"),
        _features(lexicons)(F.col("text"), F.col("half")).alias("f"))
        .select("label", "part", "weight", *[F.col("f")[i].alias(f) for i, f in enumerate(FEATURES)]))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    held_back = F.col("part") >= 7
    kinds = {(r["label"], r["b"]) for r in table.select("label", held_back.alias("b")).distinct().collect()}
    if len(kinds) < 4:
        held_back = F.lit(True)
        training = table
    else:
        training = table.where(~held_back)
    trees = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxDepth=3, maxIter=25,
                          stepSize=0.2, seed=11).fit(assemble.transform(training))
    raw = _Raw()
    judged = raw.transform(trees.transform(assemble.transform(table.where(held_back))))
    isotonic = IsotonicRegression(labelCol="label", featuresCol="raw_score", weightCol="weight",
                                  predictionCol="calibrated").fit(judged)
    return ToxicityModel(lexicons[2], counts[1] / total, _Chain([assemble, trees, raw, isotonic]))
