"""White-space words of whole texts, hashed in bulk.

A word is a maximal run of characters other than space and the controls
U+0009 to U+000D. Texts are read as UTF-8, where those six characters are
single bytes, so one pass over the bytes finds every word of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

CHUNK_BYTES = 1 << 16
_RANDOM = np.random.default_rng(20240607)
_BASE = 0x9E3779B97F4A7C15
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ANY_SPACE = re.compile(rb"[ \t-\r]")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


def _powers(n: int, cache={}) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(cache.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["up"][:n], cache["down"][:n]


def _hash_bytes(data: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word: a polynomial in its bytes, read off one running sum."""
    raw = np.frombuffer(data, np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut at white space into pieces of about CHUNK_BYTES."""
    at = 0
    while at < len(text):
        found = _ANY_SPACE.search(text, at + CHUNK_BYTES)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def hash_words(texts: Iterable[str | None], lower: bool = False) -> list[np.ndarray]:
    """The 64-bit hashes of every text's words, in order; none for a null text.

    With ``lower``, A-Z hash like a-z. Equal words have equal hashes in every
    process.
    """
    codes = _LOWER_CODES if lower else _BYTE_CODES
    found: list[np.ndarray] = []
    group: list[bytes] = []

    def flush() -> None:
        if group:
            hashes, starts = _hash_bytes(b"\n".join(group), codes)
            ends = np.cumsum([len(t) + 1 for t in group])
            found.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
            group.clear()

    size = 0
    for text in texts:
        data = text.encode() if text else b""
        if len(data) > CHUNK_BYTES:
            flush()
            size = 0
            found.append(np.concatenate([_hash_bytes(p, codes)[0] for p in _pieces(data)]))
            continue
        if size + len(data) > CHUNK_BYTES:
            flush()
            size = 0
        group.append(data)
        size += len(data) + 1
    flush()
    return found


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` successive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, length):
        h = (h ^ (h >> np.uint64(29))) * _MIX_A + words[k:n + k]
    return mix(h)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct word runs; a shorter text is one run, an empty one none."""
    if len(words) == 0:
        return words
    return np.unique(windows(words, min(length, len(words))))


def grouped(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition that is sorted by ``keys``, one at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        new[0] = bool(held) and bool((held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any())
        cuts = [*np.flatnonzero(new), len(batch)]
        if cuts[0]:
            held.append(batch.iloc[:cuts[0]])
        for start, end in zip(cuts, cuts[1:]):
            if held:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
            held = [batch.iloc[start:end]]
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
