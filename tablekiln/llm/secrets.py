"""Credentials in texts, found by keyword first.

One Aho-Corasick automaton finds every keyword of every rule in a single pass.
A rule's regular expression is tried only where one of its keywords stands, and
only from there on. Rules for tokens that carry a checksum compute it again, so
a string that merely looks like a token is not reported. Runs of hexadecimal
digits have no keyword; two signs at a fixed distance tell where one may be.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_RUN = re.compile("[0-9a-f]+")
SHORTEST_HEX = 24
HEX_DIGITS = frozenset(b"0123456789abcdef")
_IS_HEX = np.isin(np.arange(256), list(HEX_DIGITS))


def has_checksum(token: re.Match) -> bool:
    """Whether the last six signs are the CRC-32 of the 30 before them, in base 62."""
    body, given = token[1][:-6], token[1][-6:]
    value = zlib.crc32(body.encode())
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits == given


@dataclass(frozen=True)
class Rule:
    """A kind of credential: where it may start, what it looks like, and what a match must fulfil."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


# Kinds that have no checksum come first. Keywords are in lower case.
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         lambda m: len(m[2]) >= 6),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), has_checksum),
    Rule("npm", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), has_checksum),
)
KINDS = ("assign", "access", "hex", "github", "npm")


def _automaton(cache=[]) -> ahocorasick.Automaton:
    if not cache:
        found = ahocorasick.Automaton()
        for number, rule in enumerate(RULES):
            for word in rule.keywords:
                found.add_word(word, (number, len(word)))
        found.make_automaton()
        cache.append(found)
    return cache[0]


def _hex_runs(data: bytes, text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least ``SHORTEST_HEX`` hexadecimal digits.

    Such a run covers two neighbours among the signs taken at half its length.
    """
    step = SHORTEST_HEX // 2
    probes = _IS_HEX[np.frombuffer(data, np.uint8)[::step]]
    done = 0
    for at in (np.flatnonzero(probes[1:] & probes[:-1]) * step).tolist():
        if at < done:
            continue
        start = at
        while start > done and data[start - 1] in HEX_DIGITS:
            start -= 1
        done = HEX_RUN.match(text, start).end()
        if done - start >= SHORTEST_HEX:
            yield start, done


def find(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every credential, by start and then by kind.

    Matches of one kind do not overlap; the leftmost wins. Places are in code
    points, the end exclusive. A null or empty text has none.
    """
    if not text:
        return []
    data = text.encode()
    # One sign per byte, so that places agree whatever the letters are.
    plain = data.decode("latin-1")
    found = [(start, 2, end) for start, end in _hex_runs(data, plain)]
    done = [0] * len(RULES)
    for last, (number, length) in _automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start >= done[number]:
            match = RULES[number].pattern.match(plain, start)
            if match:
                done[number] = match.end()
                if RULES[number].valid(match):
                    found.append((start, KINDS.index(RULES[number].kind), match.end()))
    found.sort()
    if found and len(data) > len(text):
        place = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        return [(KINDS[k], int(place[a]) - 1, int(place[b - 1])) for a, k, b in found]
    return [(KINDS[k], a, b) for a, k, b in found]


def spans(text: Column) -> Column:
    """Every credential of whole texts, as an array of ``kind``, ``start`` and ``end``."""
    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(t)] for t in texts], dtype=object)
    return run(text)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
