"""Byte-level BPE encoding and decoding without regular expressions.

The usual split of a text into words, numbers, symbols and white space is a
small automaton over character classes. Each character stands for a function
from state to state, and composing functions is associative, so the states
before all characters come from a scan in which many blocks advance together.
The slices between the boundaries are merged by rank; results are cached,
because most slices repeat.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyspark.llm.common import ROWS_AT_ONCE, send_small_batches, text_function, whole_text

CHARS_AT_ONCE = 1 << 18
CACHED_SLICES = 400_000

# Character classes.
LETTER, NUMBER, OTHER, SPACE = range(4)
# What the automaton reads. An apostrophe that opens a contraction ('s, 'll) is told
# apart, and so is the last character of white space that other text follows.
(
    READ_LETTER, READ_NUMBER, READ_OTHER, READ_SHORT, READ_LONG, READ_LAST_BLANK, READ_LAST_SPACE, READ_SPACE, READ_END,
) = range(9)
# What it has just read: FRESH starts a slice in any case, BLANK joins what follows,
# and LEFT1 and LEFT2 have letters of a contraction to go.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, BLANK, IN_SPACE, LEFT1, LEFT2 = STATES = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, read: int) -> tuple[int, bool]:
    """The next state, and whether a slice starts at this character."""
    if read == READ_LETTER:
        if state in (LEFT1, LEFT2):
            return (FRESH if state == LEFT1 else LEFT1), False
        return IN_LETTERS, state not in (IN_LETTERS, BLANK)
    if read == READ_NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, BLANK)
    if read in (READ_OTHER, READ_SHORT, READ_LONG):
        if state in (IN_OTHERS, BLANK) or read == READ_OTHER:
            return IN_OTHERS, state not in (IN_OTHERS, BLANK)
        return (LEFT1 if read == READ_SHORT else LEFT2), True
    if read == READ_SPACE:
        return IN_SPACE, state != IN_SPACE
    return (BLANK if read == READ_LAST_BLANK else FRESH), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Functions that texts can stand for, closed under composition.

    Returns the function of each symbol, the composition table, each function's
    values, and where slices start by state and symbol.
    """
    symbols = [tuple(_step(s, read)[0] for s in STATES) for read in range(READ_END + 1)]
    known = {f: i for i, f in enumerate(dict.fromkeys(symbols))}
    grown = list(known)
    for f in grown:  # grows while it is read
        for g in symbols:
            both = tuple(g[x] for x in f)
            if both not in known:
                known[both] = len(known)
                grown.append(both)
    compose = np.array([[known[tuple(g[x] for x in f)] for g in grown] for f in grown], dtype=np.uint16)
    starts = np.array([[_step(s, read)[1] for read in range(READ_END + 1)] for s in STATES])
    return np.array([known[f] for f in symbols], dtype=np.uint16), compose, np.array(grown, dtype=np.uint8), starts


def scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each position; blocks advance together."""
    n = len(functions)
    if n <= 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], functions[i]]
        return out
    width = int(n**0.5)
    whole = n - n % width
    table = functions[:whole].reshape(-1, width).T.copy()
    for i in range(1, width):
        table[i] = compose[table[i - 1], table[i]]
    before = scan(table[-1], compose)
    table[:, 1:] = compose[before[:-1], table[:, 1:]]
    out = np.empty_like(functions)
    out[:whole] = table.T.reshape(-1)
    rest = functions[whole:].copy()
    for i in range(len(rest)):
        rest[i] = compose[out[whole - 1] if i == 0 else rest[i - 1], rest[i]]
    out[whole:] = rest
    return out


@functools.cache
def _char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    classes[WHITE_SPACE] = SPACE
    return classes


def slice_starts(text: str, ends: np.ndarray) -> np.ndarray:
    """Where slices start in texts joined by one character each, which stand at ``ends``."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    classes = _char_classes()[codes]
    filled = classes != SPACE
    filled[ends] = False
    follows = np.r_[filled[1:], False]
    symbols = np.where(classes == SPACE, np.where(follows, np.where(codes == 0x20, READ_LAST_BLANK, READ_LAST_SPACE), READ_SPACE), classes)
    quotes = np.flatnonzero(codes == ord("'"))
    next1, next2 = np.r_[codes, 0, 0][quotes + 1], np.r_[codes, 0, 0][quotes + 2]
    short = np.isin(next1, [ord(c) for c in "stmd"])
    long = ((next2 == ord("e")) & np.isin(next1, [ord("r"), ord("v")])) | ((next1 == ord("l")) & (next2 == ord("l")))
    symbols[quotes] = np.where(short, READ_SHORT, np.where(long, READ_LONG, READ_OTHER))
    symbols[ends] = READ_END
    functions, compose, values, starts = _automaton()
    after = values[scan(functions[symbols], compose), FRESH]
    return np.flatnonzero(starts[np.r_[np.uint8(FRESH), after[:-1]], symbols])


class Encoder:
    """Encodes and decodes with the ranks of a byte-level BPE vocabulary."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.decimal = [str(i) for i in range(len(self.tokens))]
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join neighbours of the lowest rank, leftmost first, until no pair has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) <= 100:
            parts = [piece[i : i + 1] for i in range(len(piece))]
            found = [ranks.get(a + b, sys.maxsize) for a, b in zip(parts, parts[1:], strict=False)]
            while found and (least := min(found)) != sys.maxsize:
                i = found.index(least)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                del found[i]
                if i < len(found):
                    found[i] = ranks.get(parts[i] + parts[i + 1], sys.maxsize)
                if i:
                    found[i - 1] = ranks.get(parts[i - 1] + parts[i], sys.maxsize)
            return tuple(ranks[p] for p in parts)
        # Long slices keep their pairs in a heap, so time stays near linear.
        end = list(range(1, len(piece) + 1))
        begin = list(range(-1, len(piece)))  # start of the part that ends here
        heap = [(r, i, i + 1, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        alive = [True] * len(piece)
        while heap:
            _, i, middle, stop = heapq.heappop(heap)
            if not (alive[i] and end[i] == middle and alive[middle] and end[middle] == stop):
                continue
            alive[middle] = False
            end[i], begin[stop] = stop, i
            if stop < len(piece) and (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, stop, end[stop]))
            if i and (r := ranks.get(piece[begin[i] : stop])) is not None:
                heapq.heappush(heap, (r, begin[i], i, stop))
        return tuple(ranks[piece[i : end[i]]] for i in range(len(piece)) if alive[i])

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text, a bounded number of characters at a time."""
        group: list[str] = []
        size = 0
        for text in texts:
            if group and size + len(text) > CHARS_AT_ONCE:
                yield from self._encode_group(group)
                group, size = [], 0
            group.append(text)
            size += len(text) + 1
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[list[int]]:
        joined = "\0".join(texts) + "\0"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = slice_starts(joined, ends)
        places = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(places, places[1:], strict=False)]
        cache = self.cache
        if len(cache) > CACHED_SLICES:
            cache.clear()
        for piece in set(pieces).difference(cache):
            cache[piece] = self.merge(piece.encode())
        ids = list(map(cache.__getitem__, pieces))
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            yield list(chain.from_iterable(ids[first:last]))
            first = last + 1

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def offsets(self, ids: list[int]) -> list[int]:
        """Byte offset at which each token starts, and the length of the text."""
        return [0, *np.cumsum([len(self.tokens[i]) for i in ids]).tolist()]


@functools.lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    """One encoder per Python worker, with its cache kept from task to task."""
    return Encoder(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file, read once by the driver and sent to the workers with the plan."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of each text; a missing text has none.

    The ids of a few hundred rows at a time leave the worker, so its memory
    doesn't depend on how many rows Spark sends it together. A column that is
    already named ``out`` is replaced.
    """
    ranks = read_ranks(ranks_path)
    send_small_batches()
    docs = docs.drop(out)
    place = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(place).to_pylist()]
                ids = [np.array(i, dtype=np.int32) for i in coder.encode_batch(texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, out])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def round_trip_digests(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "encoded") -> DataFrame:
    """Encode each text, decode the ids again and add digests of both.

    ``out`` is a struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by spaces) and ``decoded_sha256`` (of the decoded bytes). The ids themselves
    stay in the worker.
    """
    ranks = read_ranks(ranks_path)

    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]

    def make():
        coder = encoder(ranks)
        return lambda texts: [
            (
                len(ids),
                hashlib.sha256(" ".join(map(coder.decimal.__getitem__, ids)).encode()).hexdigest(),
                hashlib.sha256(coder.decode(ids)).hexdigest(),
            )
            for ids in coder.encode_batch(texts)
        ]

    digest = text_function("n_tokens long, ids_sha256 string, decoded_sha256 string", pa.struct(fields), make)
    return docs.withColumn(out, digest(whole_text(text)))
