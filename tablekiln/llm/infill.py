"""Fill-in-the-middle examples: a text cut in three, with its middle moved last.

Cuts fall between units, which are runs of the letters A-Z and a-z, or single
other characters. Texts are cut into chunks where a rolling hash of the last
bytes says so, so passages that texts share fall into the same chunks. What
is known about a chunk (how many units and characters start in it, and whether
letters touch its ends) is remembered by its content. Such summaries add up to
the units of a whole text and lead to the chunk that a cut falls in; only that
one is read again.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekiln.core import col

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SHORTEST, LONGEST = 256, 8192
REMEMBERED = 1 << 15
_CODES = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_CUT = np.uint32(0x3FF << 22)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_KNOWN: dict[bytes, tuple[int, int, bool, bool]] = {}


def chunks(data: bytes) -> list[bytes]:
    """``data`` in pieces of ``SHORTEST`` to ``LONGEST`` bytes (the last may be
    shorter), cut where the hash of the last 16 bytes has ten zero bits."""
    if len(data) <= SHORTEST:
        return [data] if data else []
    rolling = _CODES[np.frombuffer(data, np.uint8)]
    for width, factor in ((1, 0x01000193), (2, 0x9E3779B1), (4, 0x85EBCA6B), (8, 0xC2B2AE35)):
        rolling[width:] += rolling[:-width] * np.uint32(factor)
    marks = (np.flatnonzero((rolling & _CUT) == 0) + 1).tolist()
    found, at = [], 0
    while len(data) - at > SHORTEST:
        mark = bisect_left(marks, at + SHORTEST)
        end = min(marks[mark] if mark < len(marks) else len(data), at + LONGEST, len(data))
        found.append(data[at:end])
        at = end
    if at < len(data):
        found.append(data[at:])
    return found


def _starts(chunk: bytes, after_letter: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where units and where characters start in a chunk."""
    raw = np.frombuffer(chunk, np.uint8)
    letter = _LETTER[raw]
    character = (raw & 0xC0) != 0x80
    inside = letter & np.concatenate(([after_letter], letter[:-1]))
    return character & ~inside, character


def summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Units and characters that start in a chunk, taken by itself, and whether it
    starts and ends with a letter."""
    known = _KNOWN.get(chunk)
    if known is None:
        units, characters = _starts(chunk, False)
        known = (int(np.count_nonzero(units)), int(np.count_nonzero(characters)), bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]]))
        if len(_KNOWN) >= REMEMBERED:
            _KNOWN.clear()
        _KNOWN[chunk] = known
    return known


def cut(text: str | None, first: int, second: int) -> tuple[int, int, int]:
    """The number n of units, and how many characters lie before each of two cuts.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` units, the
    smaller one first.
    """
    parts = chunks((text or "").encode())
    found = [summary(p) for p in parts]
    joined = [False, *(a[3] and b[2] for a, b in zip(found, found[1:]))]
    units = list(accumulate((s[0] - j for s, j in zip(found, joined)), initial=0))
    characters = list(accumulate((s[1] for s in found), initial=0))
    n = units[-1]

    def place(unit: int) -> int:
        if unit == n:
            return characters[-1]
        at = bisect_right(units, unit) - 1
        starts, signs = _starts(parts[at], joined[at])
        return characters[at] + int(np.count_nonzero(signs[:np.flatnonzero(starts)[unit - units[at]]]))

    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, place(low), place(high)


def cuts(text: Column, first: Column, second: Column) -> Column:
    """:func:`cut` of whole texts, as a struct of ``n``, ``low`` and ``high``."""
    @F.pandas_udf("n long, low long, high long")
    def run(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        rows = [cut(*row) for row in zip(texts, firsts.tolist(), seconds.tolist())]
        return pd.DataFrame(rows, columns=["n", "low", "high"], dtype="int64")
    return run(text, first, second)


def rearrange(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 1,
              plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row ``(doc_id, n, form, prefix_chars, middle_chars, output)`` per row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. The shares of plain and of suffix-first texts are
    given in percent; which texts they are, and where texts are cut, follows
    from the id and ``seed``. An empty text, a null one (taken as empty) and one
    that holds a marker stay plain. Rows without an id are cut alike; rows that
    repeat an id are each cut by their own length. Other columns are ignored.
    """
    whole = F.coalesce(col(text).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(col(doc_id).cast("string"), F.lit(""))), 256)
    rows = docs.select(col(doc_id).alias("doc_id"), whole.alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    plain = F.col("text").eqNullSafe("") | (draws[2] % 100 >= 100 - plain_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains(F.col("text"), F.lit(marker))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), cuts(F.col("text"), draws[0], draws[1]).alias("cut"))
    low, high = F.col("cut.low"), F.col("cut.high")
    prefix = F.substring("text", F.lit(1), low.cast("int"))
    middle = F.substring("text", (low + 1).cast("int"), (high - low).cast("int"))
    suffix = F.substring("text", (high + 1).cast("int"), F.length("text"))
    output = F.when(F.col("form") == "plain", F.col("text")) \
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)) \
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    cut_only = F.col("form") != "plain"
    return rows.select("doc_id", "cut.n", "form", F.when(cut_only, low).alias("prefix_chars"),
                       F.when(cut_only, high - low).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
