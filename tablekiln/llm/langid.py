"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter run is the
product of its letters' vectors, each permuted by its place; a text is the sum
of its runs, and a language the sum of its texts at equal length. A text gets
the language whose sum has the largest cosine with its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekiln.core import col

SIZE = 2048
GRAM = 3
UNKNOWN = "und"
SPREAD = 3
ENOUGH = 10
_BITS = np.uint64(21)
_LETTERS: dict[int, np.ndarray] = {}


def letter_vector(code: int) -> np.ndarray:
    """The random vector of a character, the same in every process."""
    if code not in _LETTERS:
        _LETTERS[code] = np.random.default_rng(code).integers(0, 2, SIZE, dtype=np.int8) * 2 - 1
    return _LETTERS[code]


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """One vector per packed letter run: permuted letter vectors, multiplied."""
    out = np.ones((len(grams), SIZE), np.int8)
    for place in range(GRAM):
        codes = (grams >> (_BITS * np.uint64(place))) & np.uint64((1 << 21) - 1)
        known, back = np.unique(codes, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(c)), place) for c in known])[back]
    return out


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The packed three-letter runs of a whole text and their counts.

    Case is ignored; everything between letters counts as one space. Without a
    letter there are none.
    """
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    kinds, back = np.unique(codes, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in kinds])
    if not letters.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.concatenate(([32], np.where(letters, kinds, 32)[back], [32])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    packed = codes[:-2] | codes[1:-1] << _BITS | codes[2:] << (_BITS * np.uint64(2))
    return np.unique(packed, return_counts=True)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language, from all its texts.

    Texts without a language are left out.
    """
    rows = docs.select(col(text).cast("string").alias("text"), col(lang).cast("string").alias("lang")) \
        .where("lang is not null and text is not null")

    def bundle(batches):
        for batch in batches:
            for lang_, texts in batch.groupby("lang")["text"]:
                counted = [gram_counts(t) for t in texts]
                grams, back = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
                shares = np.concatenate([n / np.sqrt((n.astype(float) ** 2).sum()) if len(n) else n for _, n in counted])
                yield pd.DataFrame({"lang": lang_, "gram": grams.astype(np.int64),
                                    "weight": np.bincount(back, shares, len(grams))})

    def profile(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang_, part in batch.groupby("lang"):
                for at in range(0, len(part), 2048):
                    cut = part.iloc[at:at + 2048]
                    vectors = gram_vectors(cut["gram"].to_numpy(np.uint64)).astype(np.float32)
                    total[lang_] = total.get(lang_, 0) + cut["weight"].to_numpy(np.float32) @ vectors
        yield pd.DataFrame({"lang": list(total), "vector": [v.astype(float) for v in total.values()]})

    weights = rows.mapInPandas(bundle, "lang string, gram long, weight double") \
        .groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    out: dict[str, np.ndarray] = {}
    for row in weights.mapInPandas(profile, "lang string, vector array<double>").collect():
        out[row["lang"]] = out.get(row["lang"], 0) + np.array(row["vector"])
    return {k: v / np.linalg.norm(v) for k, v in sorted(out.items()) if np.linalg.norm(v) > 0}


def predictor(profiles: dict[str, np.ndarray]):
    """A column function ``text, left out -> (lang_pred, score)``; the language
    that ``left out`` names, if any, is not considered.

    ``score`` is the cosine with the language's profile, not below 0. A null
    text, one without letters, and any text when no language is known give
    ``und`` and 0. Equal cosines go to the first language by name.
    """
    names = list(profiles)
    matrix = np.stack(list(profiles.values())).T.astype(np.float32) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: pd.Series, left_out: pd.Series) -> pd.DataFrame:
        counted = [gram_counts(t) for t in batches]
        known = np.unique(np.concatenate([g for g, _ in counted] or [np.zeros(0, np.uint64)]))
        if not names or not len(known):
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(batches), "score": [0.0] * len(batches)})
        # Summing is linear: a text's product with a profile is the sum of its runs' products.
        parts = np.concatenate([gram_vectors(known[i:i + 1024]).astype(np.float32) @ matrix
                                for i in range(0, len(known), 1024)]).astype(float)
        langs, scores = [], []
        for (grams, counts), without in zip(counted, left_out):
            if not len(grams):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            # Vectors of different runs are nearly orthogonal, each of squared length SIZE.
            length = np.sqrt(SIZE * (counts.astype(float) ** 2).sum())
            cosines = counts @ parts[np.searchsorted(known, grams)] / length
            if without in profiles:
                cosines[names.index(without)] = -1
            best = int(np.argmax(cosines))
            langs.append(names[best])
            scores.append(float(min(1.0, max(0.0, cosines[best]))))
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    return predict


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", name: str = "language",
             left_out: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang_pred`` and ``score``.

    The column ``left_out`` names a language that is not considered for its row.
    """
    without = col(left_out) if left_out else F.lit(None)
    return docs.withColumn(name, predictor(profiles)(col(text).cast("string"), without.cast("string")))


def lowest_scores(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", lang: str = "lang") -> list[float]:
    """The score below which a text is in none of the known languages, by the
    power of two its length reaches.

    ``docs`` holds labelled texts that no profile was made from. Scored without
    their own language, they show how texts in an unlearned one score; the
    bound is ``SPREAD`` standard deviations above that mean. A length with few
    texts takes the bound of the next shorter one; without any, all scores are
    accepted.
    """
    score = F.col("language.score")
    rows = identify(docs.select(col(text).alias("text"), col(lang).alias("lang")), profiles, left_out="lang") \
        .groupBy(length_band().alias("band")) \
        .agg(F.count("*").alias("n"), (F.avg(score) + SPREAD * F.stddev_pop(score)).alias("low")).collect()
    found = {r["band"]: r["low"] for r in rows if r["n"] >= ENOUGH}
    lows = [0.0]
    for band in range(32):
        lows.append(found.get(band, lows[-1]))
    return lows[1:]


def length_band(text: str = "text") -> Column:
    """The power of two that a text's length reaches, 0 to 31."""
    return F.floor(F.log2(F.greatest(F.length(col(text)), F.lit(1)))).cast("int")
