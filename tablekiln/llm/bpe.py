"""Byte-level BPE encoding and decoding.

Text is first cut into pieces: contractions, runs of letters, of numbers and of
other signs, each with a space before it, and white space. The cuts come from
a small automaton over character classes. Each character is a function from
state to state; such functions combine associatively, so blocks of text are
scanned side by side and joined afterwards. Few functions can arise, so they are
numbered and combined by a table. Each distinct piece is merged once, side by
side with the other new ones, and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
import struct
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LETTER, NUMBER, OTHER, SHORT, LONG, JOINED, ALONE, WHITE, RESET = range(9)
START, SPACE, LETTERS, NUMBERS, OTHERS, WHITES, ONE_MORE, TWO_MORE = range(8)
WIDTH = 64
CHUNK = 1 << 16
REMEMBERED = 1_000_000
SHORT_PIECE = 64
NO_RANK = (1 << 31) - 1
SAFE_CUT = re.compile(r"[^\s](?= [^\W\d_])")


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here", by character class and state."""
    step = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (WHITE, WHITES)):
        step[kind] = run
        starts[kind, run] = False
        if kind != WHITE:
            starts[kind, SPACE] = False
    # The letters of a contraction belong to its apostrophe.
    step[LETTER, [ONE_MORE, TWO_MORE]] = START, ONE_MORE
    starts[LETTER, [ONE_MORE, TWO_MORE]] = False
    # An apostrophe opens a contraction unless other signs or a space lead up to it.
    for kind, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        step[kind] = state
        step[kind, [OTHERS, SPACE]] = OTHERS
        starts[kind, [OTHERS, SPACE]] = False
    step[JOINED], step[ALONE], step[RESET] = SPACE, START, START
    return step, starts


def _combined(step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every function from state to state that a text can stand for, the one of
    no text first, and the function's number after one more character, by
    character class and number before."""
    found = {tuple(range(8)): 0}
    after = []
    for function in (queue := [*found]):
        after.append([])
        for character in step.tolist():
            longer = tuple(character[state] for state in function)
            if longer not in found:
                found[longer] = len(found)
                queue.append(longer)
            after[-1].append(found[longer])
    return np.array([*found], np.uint8), np.array(after, np.intp).T.copy()


STEP, STARTS = _automaton()
FUNCTIONS, AFTER = _combined(STEP)


def _matched(pattern: str) -> np.ndarray:
    """All code points that a class of the split pattern matches, as the tokenizer library reads it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    bytes_only = tiktoken.Encoding("classes", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([i]): i for i in range(256)})
    return np.frombuffer(bytes(bytes_only.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)


def _classes(cache=[]) -> np.ndarray:
    """The class of every code point."""
    if not cache:
        table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
            table[_matched(pattern)] = kind
        cache.append(table)
    return cache[0]


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in an array of code points; ``ends`` holds the places
    of the separators that follow each text, which are pieces of their own."""
    n = len(codes)
    kinds = _classes()[codes]
    kinds[ends] = RESET
    ahead = np.concatenate((codes, [0, 0]))
    apostrophe = np.flatnonzero(codes == 39)
    one, two = ahead[apostrophe + 1], ahead[apostrophe + 2]
    kinds[apostrophe[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = one.astype(np.int64) * 256 + two
    kinds[apostrophe[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    # The last white space before a word joins it if it is a plain space, and else stands alone.
    last = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & (kinds[1:] != RESET))
    kinds[last] = np.where(codes[last] == 32, JOINED, ALONE)

    rows = -(-n // WIDTH)
    grid = np.full(rows * WIDTH, RESET, np.intp)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, WIDTH).T)
    function = np.zeros(rows, np.intp)
    for column in grid * AFTER.shape[1]:
        function = AFTER.take(column + function)
    states = [START]
    for ends_in in FUNCTIONS[function[:-1]].tolist():
        states.append(ends_in[states[-1]])
    state = np.array(states, np.uint8)
    found = np.empty((WIDTH, rows), bool)
    for at, column in enumerate(grid * 8):
        place = column + state
        found[at] = STARTS.take(place)
        state = STEP.take(place)
    return np.flatnonzero(found.T.ravel()[:n])


def _parts(text: str) -> Iterator[str]:
    """A long text cut where a word follows a plain space, as a piece always starts there."""
    at = 0
    while len(text) - at > CHUNK:
        cut = SAFE_CUT.search(text, at + CHUNK)
        if not cut:
            break
        yield text[at:cut.start() + 1]
        at = cut.start() + 1
    yield text[at:]


def _cut(parts: list[str], change: Callable[[list[bytes]], list[bytes]]) -> list[list[bytes]]:
    """The pieces of several texts, found in one scan and changed together."""
    joined = "\n".join([*parts, ""])
    data = joined.encode()
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = piece_starts(codes, ends)
    first = np.searchsorted(starts, ends)
    if len(data) != len(joined):
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF).astype(np.int64) + (codes > 0xFFFF)
        starts = np.concatenate(([0], np.cumsum(widths)))[starts]
    edges = starts.tolist()
    found = change([data[a:b] for a, b in zip(edges, [*edges[1:], len(data)])])
    return [found[a:b] for a, b in zip([0, *(first[:-1] + 1).tolist()], first.tolist())]


def pieces(texts: Iterable[str | None], change: Callable[[list[bytes]], list[bytes]] = list) -> Iterator[list[bytes]]:
    """The pieces of each text, as UTF-8; none for a null text. ``change`` gives
    what to return for each of a list of pieces, which are those of many texts."""
    held: list[tuple[str, bool]] = []
    size = 0

    def flush() -> Iterator[list[bytes]]:
        whole: list[bytes] = []
        for (_, final), found in zip(held, _cut([p for p, _ in held], change)):
            whole.extend(found)
            if final:
                yield whole
                whole = []
        held.clear()

    for text in texts:
        parts = list(_parts(text or ""))
        held.extend((p, i == len(parts) - 1) for i, p in enumerate(parts))
        size += sum(map(len, parts))
        if size > CHUNK:
            yield from flush()
            size = 0
    if held:
        yield from flush()


class Tokenizer:
    """Encodes with ``ranks``, the merge order and id of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.known: dict[bytes, bytes] = {}
        self.letters = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        # The last one is no pair, so that a search always ends at some place.
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*map(pairs.get, self.pairs[:-1].tolist()), NO_RANK], np.int64)

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        end = len(piece)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(end - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        alive = [True] * end
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle == end or after[middle] != stop:
                continue
            alive[middle] = False
            after[i] = stop
            if stop < end:
                before[stop] = i
                rank = ranks.get(piece[i:after[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, after[stop]))
            if before[i] >= 0:
                rank = ranks.get(piece[before[i]:stop])
                if rank is not None:
                    heapq.heappush(heap, (rank, before[i], stop))
        return [ranks[piece[i:after[i]]] for i in range(end) if alive[i]]

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id, which is also the rank, of each pair of ids as one token."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_RANK)

    def merge_all(self, found: list[bytes]) -> list[bytes]:
        """Packed ids of pieces of two bytes or more. Each step joins one pair in
        every piece, chosen as in :meth:`merge`, so this suits many short ones."""
        sizes = np.array([*map(len, found)])
        firsts = np.cumsum(sizes) - sizes
        ids = self.letters[np.frombuffer(b"".join(found), np.uint8)]
        alive = np.ones(len(ids), bool)
        # Of the pieces still open: each token's place and id, and what it gives with the next one.
        at, token, joined = np.arange(len(ids)), ids, np.full(len(ids), NO_RANK)
        joined[:-1] = self._join(ids[:-1], ids[1:])
        joined[firsts[1:] - 1] = NO_RANK
        starts = firsts
        while len(starts):
            lowest = np.minimum.reduceat(joined << 32 | np.arange(len(joined)), starts)
            more = lowest < NO_RANK << 32
            hit = lowest[more] & 0xFFFFFFFF
            token[hit] = ids[at[hit]] = joined[hit]
            alive[at[hit + 1]] = False
            joined[hit] = joined[hit + 1]
            left = np.repeat(more, sizes)
            left[hit + 1] = False
            hit = (np.cumsum(left) - 1)[hit]
            at, token, joined = at[left], token[left], joined[left]
            sizes = sizes[more] - 1
            starts = np.cumsum(sizes) - sizes
            after, before = hit[hit < starts + sizes - 1], hit[hit > starts] - 1
            joined[after] = self._join(token[after], token[after + 1])
            joined[before] = self._join(token[before], token[before + 1])
        packed = ids[alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.add.reduceat(alive, firsts, dtype=np.int64))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _packed(self, found: list[bytes]) -> list[bytes]:
        """Packed ids of each piece; those of pieces not too long are remembered."""
        packed = [*map(self.known.get, found)]
        new = [i for i, ids in enumerate(packed) if ids is None]
        if new:
            ids = {p: struct.pack("<I", self.ranks[p]) if p in self.ranks else b"" for p in {found[i] for i in new}}
            short = [p for p, known in ids.items() if not known and len(p) <= SHORT_PIECE]
            ids.update(zip(short, self.merge_all(short) if short else []))
            if len(self.known) + len(ids) > REMEMBERED:
                self.known.clear()
            self.known.update((p, known) for p, known in ids.items() if known)
            for i in new:
                packed[i] = ids[found[i]] or np.array(self.merge(found[i]), "<u4").tobytes()
        return packed

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text as little-endian 32-bit integers."""
        return map(b"".join, pieces(texts, self._packed))

    def offsets(self, packed: bytes) -> np.ndarray:
        """Where each id's bytes start in the decoded text, and the end of the last."""
        return np.cumsum([0, *(len(self.tokens[i]) for i in np.frombuffer(packed, "<u4").tolist())])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}


_TOKENIZERS: dict[str, Tokenizer] = {}


def _tokenizer(shared) -> Tokenizer:
    """One tokenizer per vocabulary and process, so that remembered pieces last."""
    name, ranks = shared.value
    if name not in _TOKENIZERS:
        _TOKENIZERS[name] = Tokenizer(ranks)
    return _TOKENIZERS[name]


def share_ranks(spark: SparkSession, name: str, folder: str | None = None):
    """Read a rank file on the driver and broadcast it; a vocabulary has a fixed size."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    ranks = read_ranks(path)
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    return spark.sparkContext.broadcast((digest, ranks))


def encoded(text: Column, shared) -> Column:
    """Ids of whole texts as ``array<int>``; a null text has none."""
    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(shared)
        return pd.Series([np.frombuffer(p, "<i4") for p in tokenizer.encode(texts)])
    return run(text)


def token_count(text: Column, shared) -> Column:
    """Number of ids of whole texts, without keeping the ids; a null text has none."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([len(p) // 4 for p in _tokenizer(shared).encode(texts)], dtype="int64")
    return run(text)


def decoded(ids: Column, shared) -> Column:
    """The bytes of an ``array<int>`` of ids; null stays null."""
    @F.pandas_udf("binary")
    def run(rows: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(shared)
        return pd.Series([None if r is None else tokenizer.decode(np.asarray(r, "<u4").tobytes()) for r in rows])
    return run(ids)


def round_trip(text: Column, shared) -> Column:
    """Number of ids, and digests of the ids and of their decoded bytes, without keeping either."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(shared)
        rows = []
        for packed in tokenizer.encode(texts):
            rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                         hashlib.sha256(tokenizer.decode(packed)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return run(text)
