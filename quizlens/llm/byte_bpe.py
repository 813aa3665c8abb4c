"""Byte-level BPE: whole texts to token ids and back, with numpy in Spark tasks.

Texts are split into pieces first, as this pattern would split them:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Each character gets a class from an array over all code
points.  What is left to know at a character is how many letters of a contraction (``'s``,
``'ll``) are still due, which takes four states; a character is then a function from four
states to four states, which fits into one byte.  Composing functions is associative, so
a prefix scan over blocks gives the state at every character of a part at once.

Pieces are looked up in a cache of bounded size; new ones are merged together, one merge a
step, by pair ranks.  Token offsets are kept, so ids turn back into the exact bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quizlens.llm.tables import read_documents
from quizlens.llm.text_arrays import Part, parts

VOCABULARY = "byte_bpe_50k.tiktoken"
CACHE_PIECES = 150_000
LONG_PIECE = 48
PART_BYTES = 1 << 18
NO_MERGE = np.int32(2**31 - 1)

LETTER, NUMBER, OTHER, WHITE = range(4)
PLAIN, DONE, ONE_LEFT, TWO_LEFT = range(4)


def _function(*to: int) -> int:
    """The states that PLAIN, DONE, ONE_LEFT and TWO_LEFT lead to, in one byte."""
    return sum(state << 2 * at for at, state in enumerate(to))


IDENTITY = _function(PLAIN, DONE, ONE_LEFT, TWO_LEFT)
ON_LETTER = _function(PLAIN, PLAIN, DONE, ONE_LEFT)
TO_PLAIN, TO_ONE_LEFT, TO_TWO_LEFT = (_function(*[s] * 4) for s in (PLAIN, ONE_LEFT, TWO_LEFT))


@lru_cache(maxsize=1)
def _compositions() -> np.ndarray:
    """At ``f << 8 | g``: the function that applies f and then g."""
    f, g = np.arange(256)[:, None], np.arange(256)[None, :]
    return sum(((g >> 2 * (f >> 2 * at & 3)) & 3) << 2 * at for at in range(4)).astype(np.uint8).ravel()


def scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """At each place, the composition of all functions up to it."""
    then = _compositions()
    if len(functions) <= width:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = then[int(out[i - 1]) << 8 | int(out[i])]
        return out
    blocks = -(-len(functions) // width)
    grid = np.full(blocks * width, IDENTITY, np.uint8)
    grid[: len(functions)] = functions
    grid = grid.reshape(blocks, width).T.copy()
    for i in range(1, width):
        grid[i] = then[grid[i - 1].astype(np.uint16) << 8 | grid[i]]
    before = np.concatenate([[np.uint8(IDENTITY)], scan(grid[-1])[:-1]]).astype(np.uint16) << 8
    return then[before[None, :] | grid].T.reshape(-1)[: len(functions)]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point; white space is Unicode's White_Space."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    classes[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = WHITE
    return classes


def piece_starts(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces begin in a run of code points; ``firsts`` are the first ones of texts."""
    n = len(codes)
    kind = _classes()[codes]
    is_first = np.zeros(n + 2, bool)
    is_first[firsts] = True
    is_first[n:] = True
    white = kind == WHITE
    before_text = np.zeros(n, bool)
    before_text[:-1] = ~white[1:] & ~is_first[1:n]
    last_white = white & before_text
    glue = last_white & (codes == 32)
    run = np.where(white & ~last_white, WHITE, np.where(last_white, WHITE + 1, kind)).astype(np.uint8)

    start = np.ones(n, bool)
    start[1:] = (run[1:] != run[:-1]) & ~glue[:-1]
    start |= last_white | is_first[:n]

    functions = np.where(kind == LETTER, ON_LETTER, TO_PLAIN).astype(np.uint8)
    marks = np.flatnonzero((codes == 39) & start)
    one, two = (np.append(codes, [0, 0, 0])[marks + k] for k in (1, 2))
    single = np.isin(one, [ord(c) for c in "stmd"]) & ~is_first[marks + 1]
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    double &= ~is_first[marks + 1] & ~is_first[np.minimum(marks + 2, n)]
    functions[firsts] = np.where(kind[firsts] == LETTER, TO_PLAIN, functions[firsts])
    functions[marks[single]], functions[marks[double]] = TO_ONE_LEFT, TO_TWO_LEFT
    state = np.zeros(n, np.uint8)
    state[1:] = scan(functions)[:-1] & 3
    letters = (kind == LETTER) & ~is_first[:n]
    start[letters & (state >= ONE_LEFT)] = False
    start[letters & (state == DONE)] = True
    return np.flatnonzero(start)


class Encoded(NamedTuple):
    """Token ids of the texts of a part; ``rows`` has each text's first token and the end."""

    ids: np.ndarray
    rows: np.ndarray


class Codec:
    """Encodes and decodes by the ranks of a vocabulary; a token's rank is its id."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.fromiter(pairs, np.int64, len(pairs))
        order = self.pair_keys.argsort()
        self.pair_keys, self.pair_ranks = self.pair_keys[order], np.fromiter(pairs.values(), np.int32, len(pairs))[order]
        self.token_ends = np.zeros(max(ranks.values()) + 2, np.int64)
        for token, rank in ranks.items():
            self.token_ends[rank + 1] = len(token)
        np.cumsum(self.token_ends, out=self.token_ends)
        by_rank = sorted(ranks, key=ranks.get)
        self.token_bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.cache: dict[bytes, int] = {}
        self.known_ids, self.known_ends = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == wanted) & (right >= 0) & (left >= 0), self.pair_ranks[at], NO_MERGE)

    def _merge_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short pieces, one after another, and how many each has.

        Each step merges every unfinished piece's leftmost pair of lowest rank.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        done = np.full((len(pieces), width + 1), -1, np.int32)
        done[np.arange(width + 1) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rows, ids, columns = np.arange(len(pieces)), done, np.arange(width + 1)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while True:
            at = ranks.argmin(1)
            low = ranks[np.arange(len(ranks)), at]
            if not (going := low != NO_MERGE).all():
                done[rows] = ids
                rows, ids, ranks, at, low = (x[going] for x in (rows, ids, ranks, at, low))
            if not len(rows):
                break
            each, past = np.arange(len(rows)), columns[:-1] > at[:, None]
            ids[:, :-1] = np.where(past, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[each, at] = low
            ranks[:, :-1] = np.where(past[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_MERGE
            ranks[each, at] = self._rank(low, ids[each, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._rank(ids[left, at[left] - 1], low[left])
        return done[done >= 0], (done >= 0).sum(1)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Ids of one long piece, with its pairs in a heap."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self._rank(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
        heap = [(int(ranks[i]), i, ids[i], ids[i + 1]) for i in np.flatnonzero(ranks != NO_MERGE).tolist()]

        def find(i: int, j: int) -> int | None:
            wanted = ids[i] << 32 | ids[j]
            at = int(self.pair_keys.searchsorted(wanted))
            return int(self.pair_ranks[at]) if at < len(self.pair_keys) and self.pair_keys[at] == wanted else None

        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if (rank := find(i, after[i])) is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))
            if before[i] >= 0 and (rank := find(before[i], i)) is not None:
                heapq.heappush(heap, (rank, before[i], ids[before[i]], ids[i]))
        return [x for x in ids if x >= 0]

    def _learn(self, pieces: list[bytes]) -> None:
        """Add new pieces to the cache."""
        pieces.sort(key=len)
        found, counts, i = [], [], 0
        while i < len(pieces) and len(pieces[i]) <= LONG_PIECE:
            j = i
            while j < len(pieces) and j < i + 8_000 and len(pieces[j]) <= min(LONG_PIECE, len(pieces[i]) + 2):
                j += 1
            ids, n = self._merge_together(pieces[i:j])
            found.append(ids)
            counts.append(n)
            i = j
        for piece in pieces[i:]:
            found.append(np.array(self._merge_long(piece), np.int32))
            counts.append([len(found[-1])])
        first = len(self.cache)
        ends = self.known_ends[first] + np.cumsum(np.concatenate(counts))
        while first + len(pieces) >= len(self.known_ends):
            self.known_ends = np.concatenate([self.known_ends, np.zeros_like(self.known_ends)])
        while ends[-1] > len(self.known_ids):
            self.known_ids = np.concatenate([self.known_ids, np.zeros_like(self.known_ids)])
        self.known_ids[self.known_ends[first] : ends[-1]] = np.concatenate(found)
        self.known_ends[first + 1 : first + 1 + len(pieces)] = ends
        self.cache.update(zip(pieces, range(first, first + len(pieces))))

    def encode(self, part: Part) -> Encoded:
        """Ids of each text of a part."""
        if not len(part.data):
            return Encoded(np.zeros(0, np.int32), np.zeros(len(part.offsets), np.int64))
        raw = part.data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        places = np.flatnonzero((part.data & 0xC0) != 0x80)
        texts = part.offsets[:-1][np.diff(part.offsets) > 0]
        starts = places[piece_starts(codes, np.searchsorted(places, texts))]
        pieces = list(map(raw.__getitem__, map(slice, starts.tolist(), np.append(starts[1:], len(raw)).tolist())))
        if len(self.cache) > CACHE_PIECES:
            self._forget()
        known = np.fromiter(map(self.cache.get, pieces, repeat(-1)), np.int64, len(pieces))
        if (new := np.flatnonzero(known < 0)).size:
            self._learn(list({pieces[i] for i in new.tolist()}))
            known[new] = [self.cache[pieces[i]] for i in new.tolist()]
        begins = self.known_ends[known]
        counts = self.known_ends[known + 1] - begins
        ends = np.cumsum(counts)
        ids = self.known_ids[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])]
        return Encoded(ids, np.append(0, ends)[np.searchsorted(starts, part.offsets)])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, and where each token ends."""
        begins = self.token_ends[ids]
        counts = self.token_ends[np.asarray(ids) + 1] - begins
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.token_bytes[np.repeat(begins - ends + counts, counts) + np.arange(total)], ends


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """One codec, with its cache, for all tasks of a Python worker."""
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A file of lines ``base64 rank``; by default the 50k vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of each document (doc_id, text): doc_id, n_tokens, ids, ends.

    ``ends`` has the byte of the text at which each token ends.  Special tokens have no
    meaning here: their strings are ordinary text.  A null or empty text has no tokens.
    Rows are kept as they come, repeated ones and those without doc_id too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for part in parts(batch.column("text"), PART_BYTES):
                ids, rows = own.encode(part)
                _, ends = own.decode(ids)
                bounds = pa.array(rows.astype(np.int32))
                ends = ends - np.repeat(part.offsets[:-1], np.diff(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part.first : part.last],
                        pa.array(np.diff(rows)),
                        pa.ListArray.from_arrays(bounds, pa.array(ids)),
                        pa.ListArray.from_arrays(bounds, pa.array(ends.astype(np.int32))),
                    ],
                    ["doc_id", "n_tokens", "ids", "ends"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, ends array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Digests that prove a vocabulary's round trip over whole texts.

    Per document: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (the bytes that the ids decode to).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        digest = lambda data, bounds: pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())
        for batch in batches:
            for part in parts(batch.column("text"), PART_BYTES):
                ids, rows = own.encode(part)
                decoded, ends = own.decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part.first : part.last],
                        pa.array(np.diff(rows)),
                        digest(ids.astype("<u4"), rows),
                        digest(decoded, np.append(0, ends)[rows]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text of ``documents``, decode the ids, and return digests of both."""
    return round_trip_digests(read_documents(spark, data_dir), read_vocabulary())
