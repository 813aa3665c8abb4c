"""Which tokens of two tokenizers stand for each other, over whole texts and over a corpus.

Tokenizer A is the byte-level BPE of ``byte_bpe``, B a sentencepiece model.  Both see a text
with one space in front, and every token covers a range of its bytes.  All ranges of both
kinds are sorted by start; a group ends where the next start reaches the running maximum of
ends, so groups are the shortest stretches that both tokenizers cut out alike.  Within groups,
overlapping tokens are expanded into pairs.

A pair whose ranges end together is a link.  Of two such tokens, one is the end of the other,
so there are at most as many different links as both vocabularies have bytes: counts of links
over the whole corpus are a small table, whatever the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.llm.byte_bpe import codec, read_vocabulary
from quizlens.llm.tables import read_documents
from quizlens.llm.text_arrays import Part, parts
from quizlens.plans.output import cut

PIECES = "piece_bpe_32k.model"
CACHE_WORDS = 100_000
BATCH_ROWS = 500
PART_BYTES = 1 << 18  # a part's tokens take some hundred times its bytes
WORD = re.compile(" +[^ ]*")


def read_pieces(path: str | None = None) -> bytes:
    """A sentencepiece model; by default the 32k model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


class Tokens(NamedTuple):
    """Tokens of the texts of a part: ids, their first and last byte (exclusive), and each text's first token."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


class PieceCodec:
    """Encodes with a sentencepiece model and knows the bytes that each piece stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        spell = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        spelled = [spell(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.ends = np.cumsum([0, *map(len, spelled)])
        if any(b" " in piece.lstrip(b" ") for piece in spelled):
            raise ValueError("a piece of this model goes on after a space, so its texts cannot be encoded word by word")
        self._forget()

    def _forget(self) -> None:
        self.known = {" ": np.int32(self.model.piece_to_id("▁")).tobytes()}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's first one.

        No piece goes on after a space, so words with the spaces before them are encoded each
        on its own, once.  The model adds the first space itself.
        """
        if len(self.known) > CACHE_WORDS:
            self._forget()
        split = [WORD.findall(f" {text}") if text else [] for text in texts]
        if new := list({word for words in split for word in words if word not in self.known}):
            found = self.model.encode([word[1:] for word in new], num_threads=1)
            self.known.update((word, np.array(ids, np.int32).tobytes()) for word, ids in zip(new, found))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        return np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces, and where each piece ends."""
        begins, counts = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        ends = np.cumsum(counts)
        return self.bytes[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """One model for all tasks of a Python worker."""
    return PieceCodec(model)


def _placed(part: Part, ids: np.ndarray, rows: np.ndarray, spelled: np.ndarray, ends: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """Tokens with their places in the part, and whether each text's tokens spell it; others lose their tokens."""
    bounds = np.append(0, ends)[rows]
    same = np.diff(bounds) == np.diff(part.offsets)
    raw, spelled = part.data.tobytes(), spelled.tobytes()
    for i in np.flatnonzero(same).tolist():
        same[i] = spelled[bounds[i] : bounds[i + 1]] == raw[part.offsets[i] : part.offsets[i + 1]]
    counts = np.diff(rows)
    moved = ends + np.repeat(part.offsets[:-1] - bounds[:-1], counts)
    starts = np.append(0, ends)[:-1] + np.repeat(part.offsets[:-1] - bounds[:-1], counts)
    return Tokens(ids, starts, moved, rows), same


def _only(tokens: Tokens, chosen: np.ndarray) -> Tokens:
    """The tokens of chosen texts; the others have none."""
    if chosen.all():
        return tokens
    counts = np.diff(tokens.rows)
    keep = np.repeat(chosen, counts)
    return Tokens(tokens.ids[keep], tokens.starts[keep], tokens.ends[keep], np.append(0, np.cumsum(np.where(chosen, counts, 0))))


def group_ranges(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each A token and of each B token, and how many groups there are."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups[: len(a.ids)], groups[len(a.ids) :], int(breaks.sum()) + bool(len(order))


def overlapping_pairs(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of tokens that share a byte."""
    first, last = np.searchsorted(b.ends, a.starts, "right"), np.searchsorted(b.starts, a.ends, "left")
    counts = last - first
    ends = np.cumsum(counts)
    return np.repeat(np.arange(len(counts)), counts), np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def _numerals(size: int) -> np.ndarray:
    """Every id in decimal, followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def _written(a: Tokens, b: Tokens, a_groups: np.ndarray, b_groups: np.ndarray, groups: int, size: int) -> list[str]:
    """For each text, its groups as ``a1,a2|b1;a3|b2,b3``."""
    a_ends, b_ends = (np.searchsorted(g, np.arange(groups), "right") for g in (a_groups, b_groups))
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    ids[np.arange(len(a.ids)) + np.append(0, b_ends)[a_groups]] = a.ids
    ids[np.arange(len(b.ids)) + a_ends[b_groups]] = b.ids
    ids[a_ends + np.append(0, b_ends)[:-1] - 1] += size
    ids[a_ends + b_ends - 1] += 2 * size
    words, rows = _numerals(size)[ids].tolist(), (a.rows + b.rows).tolist()
    return ["".join(words[x:y])[:-1] for x, y in zip(rows[:-1], rows[1:])]


def align_tokens(docs: DataFrame, vocabulary: bytes, pieces: bytes) -> DataFrame:
    """Align both tokenizers' tokens of each document (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_overlaps (pairs of tokens that share a byte), groups
    (``a1,a2|b1;a3|b2,b3``: ids of A and B, a semicolon between groups) and links (for each pair
    that ends together, A's id times 2**32 plus B's).  Strings of special tokens are ordinary
    text.  Null and empty texts have no tokens, nor have texts that B changes, so that its
    pieces do not spell them.  Rows are kept as they come, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, other = codec(vocabulary), piece_codec(pieces)
        size = max(len(own.token_ends), len(other.ends))
        for batch in (whole.slice(first, BATCH_ROWS) for whole in batches for first in range(0, len(whole), BATCH_ROWS)):
            text = pc.fill_null(batch.column("text"), "")
            spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))
            for part in parts(spaced, PART_BYTES):
                ids, rows = own.encode(part)
                a, a_spells = _placed(part, ids, rows, *own.decode(ids))
                ids, rows = other.encode(text[part.first : part.last].to_pylist())
                b, b_spells = _placed(part, ids, rows, *other.decode(ids))
                spells = a_spells & b_spells
                a, b = _only(a, spells), _only(b, spells)
                a_groups, b_groups, groups = group_ranges(a, b)
                left, right = overlapping_pairs(a, b)
                overlaps = np.diff(np.searchsorted(left, a.rows))
                together = a.ends[left] == b.ends[right]
                left, right = left[together], right[together]
                links = np.searchsorted(left, a.rows)
                row_groups = np.diff(np.searchsorted(a_groups, np.arange(groups)).searchsorted(a.rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part.first : part.last],
                        pa.array(np.diff(a.rows)),
                        pa.array(np.diff(b.rows)),
                        pa.array(row_groups),
                        pa.array(overlaps),
                        pa.array(_written(a, b, a_groups, b_groups, groups, size), pa.string()),
                        pa.ListArray.from_arrays(pa.array(links, pa.int32()), pa.array(a.ids[left].astype(np.int64) << 32 | b.ids[right])),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups", "links"],
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): how often each pair of ids is linked, and whether no other A id has a higher count with b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(_flat(batch.column("links")), return_counts=True)
            links, back = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])

    counts = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = counts.select(F.shiftright("link", 32).alias("a"), F.col("link").bitwiseAND(2**32 - 1).alias("b"), "n")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_links, n_best (links that are their B id's most frequent ones) and count_sum to aligned documents.

    ``counts`` is the table of ``link_counts``, which the vocabularies bound: tasks get it whole.
    """
    known = counts.toArrow()
    column = lambda name: known[name].to_numpy()
    keys = column("a") << 32 | column("b")
    order = np.argsort(keys)
    keys, n, best = keys[order], column("n")[order], column("best")[order].astype(bool)
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            per_row = pc.list_value_length(links).to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, _flat(links))
            sums = [np.append(0, np.cumsum(values))[np.append(0, np.cumsum(per_row))] for values in (best[at], n[at])]
            added = [pa.array(per_row.astype(np.int64)), *(pa.array(np.diff(s).astype(np.int64)) for s in sums)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(run, f"{fields}, n_links long, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of every text of ``documents`` and rate its links by the whole corpus."""
    found = align_tokens(read_documents(spark, data_dir), read_vocabulary(), read_pieces())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = cut(found.select("doc_id", "n_a", "n_b", "n_groups", "n_overlaps", digest, "links"))
    rated = rate_links(aligned, link_counts(aligned))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
