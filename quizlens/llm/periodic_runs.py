"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q that no neighbouring word extends.  Every
run repeats a Lyndon word: one that is smaller than all its proper suffixes, in the usual
order of words or in its reverse.  The longest Lyndon word at each place is therefore a
candidate, and how far its period reaches to both sides takes two questions about longest
common extensions.  Suffix trees of the words and of their reversal answer them: the
extension of two places is the depth of their lowest common ancestor, which is a range
minimum over an Euler tour.

Only runs of ``REPEATS`` periods or more count.  In such a run, every three words in a row
stand three times at least, so trees are built only for the parts of a text where that holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlens.llm.text_arrays import parts

LEAST_WORDS, REPEATS = 6, 4


class SuffixTree:
    """Ukkonen's suffix tree of numbers from 1 upwards; an end smaller than all of them is added."""

    def __init__(self, numbers: list[int]):
        text = [*numbers, 0]
        n, width = len(text), max(text) + 1
        self.size = len(numbers)
        # the node at the end of the edge that leaves node v with number c is edges[v * width + c]
        edges: dict[int, int] = {}
        start, end, link, suffix = [0], [0], [0], [-1]
        node = at = length = due = 0
        for i, number in enumerate(text):
            due += 1
            unlinked = 0
            while due:
                if not length:
                    at = i
                key = node * width + text[at]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(start)
                    start.append(i), end.append(n), link.append(0), suffix.append(i - due + 1)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    first = start[below]
                    span = end[below] - first
                    if length >= span:
                        at += span
                        length -= span
                        node = below
                        continue
                    if text[first + length] == number:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    middle = edges[key] = len(start)
                    start.append(first), end.append(first + length), link.append(0), suffix.append(-1)
                    start[below] = first + length
                    edges[middle * width + text[first + length]] = below
                    edges[middle * width + number] = middle + 1
                    start.append(i), end.append(n), link.append(0), suffix.append(i - due + 1)
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                due -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = i - due + 1
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.below = np.fromiter(edges.values(), np.int64, len(edges))
        self.above, self.number = keys // width, keys % width
        self.span, self.suffix = np.array(end) - np.array(start), np.array(suffix)

    def tour(self, reverse: bool = False) -> np.ndarray:
        """All nodes from the root down, smaller numbers first; ``reverse`` turns their order, but the end stays first."""
        turned = np.where(self.number, -self.number, -1 - self.number.max()) if reverse else self.number
        by = np.lexsort((-turned, self.above))
        bounds = np.searchsorted(self.above[by], np.arange(len(self.span) + 1)).tolist()
        children, waiting, order = self.below[by].tolist(), [0], []
        while waiting:
            node = waiting.pop()
            order.append(node)
            first, last = bounds[node], bounds[node + 1]
            if first < last:
                waiting += children[first:last]
        return np.array(order)

    def ranks(self, tour: np.ndarray) -> np.ndarray:
        """The place of each suffix in the order of a tour, the empty one first."""
        leaves = self.suffix[tour]
        ranks = np.empty(self.size + 1, np.int64)
        ranks[leaves[leaves >= 0]] = np.arange(self.size + 1)
        return ranks


class Extensions:
    """How many words two suffixes share from their start on, for many pairs at once."""

    def __init__(self, tree: SuffixTree, tour: np.ndarray):
        self.ranks = tree.ranks(tour)
        parent = np.zeros(len(tour), np.int64)
        parent[tree.below] = tree.above
        depth = np.zeros(len(tour), np.int64)
        for node, above, span in zip(tour[1:].tolist(), parent[tour[1:]].tolist(), tree.span[tour[1:]].tolist()):
            depth[node] = depth[above] + span
        # between two leaves, the tour comes back to no node above their lowest common ancestor
        leaves = np.flatnonzero(tree.suffix[tour] >= 0)
        back = depth[parent[tour]]
        shared = np.minimum.reduceat(back, leaves[:-1] + 1).astype(np.int32) if len(leaves) > 1 else np.zeros(0, np.int32)
        self.minima = [shared]
        while 2 ** len(self.minima) <= len(shared):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Shared words of pairs of different suffixes."""
        low, high = np.minimum(self.ranks[one], self.ranks[other]), np.maximum(self.ranks[one], self.ranks[other])
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            own = level == k
            out[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - 2**k])
        return out


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix, the next one that is smaller: the longest Lyndon word at its place ends there."""
    ranks = ranks.tolist()
    found = list(range(1, len(ranks) + 1))
    for i in range(len(ranks) - 2, -1, -1):
        own, j = ranks[i], i + 1
        while ranks[j] > own:
            j = found[j]
        found[i] = j
    return np.array(found[:-1])


def runs_of(numbers: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a list of numbers, ``REPEATS`` periods long or longer."""
    _, numbers = np.unique(numbers, return_inverse=True)
    n, numbers = len(numbers), numbers + 1
    tree, mirrored = SuffixTree(numbers.tolist()), SuffixTree(numbers[::-1].tolist())
    tour = tree.tour()
    forward, backward = Extensions(tree, tour), Extensions(mirrored, mirrored.tour())
    found = []
    for order in (forward.ranks, tree.ranks(tree.tour(reverse=True))):
        start = np.arange(n)
        again = _next_smaller(order)
        period = again - start
        start, again, period = (x[REPEATS * period <= n] for x in (start, again, period))
        # words before both places are suffixes of the mirrored text; the end is a suffix without words
        before, after = backward(n - start, n - again), forward(start, again)
        found.append(np.column_stack([start - before, before + period + after, period]))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])]


def _often_repeated(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the parts of a text whose words all lie in three-word windows found three times in the part."""
    parts, waiting = [], [(0, len(numbers))]
    while waiting:
        first, last = waiting.pop()
        if last - first < LEAST_WORDS:
            continue
        own = numbers[first:last]
        if int(own.max()) < 1 << 21:
            windows = (own[:-2] << 42) | (own[1:-1] << 21) | own[2:]
        else:
            windows = np.unique(np.column_stack([own[:-2], own[1:-1], own[2:]]), axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(windows, kind="stable")
        sorted_windows = windows[order]
        often = sorted_windows[2:] == sorted_windows[:-2]
        inside = np.zeros(len(own) + 2, bool)
        for k in range(3):
            at = order[k : len(order) - 2 + k][often]
            for word in range(1, 4):
                inside[at + word] = True
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2) + first
        if len(edges) == 1 and tuple(edges[0]) == (first, last):
            parts.append((first, last))
        else:
            waiting += map(tuple, edges.tolist())
    return parts


def text_runs(words: list[bytes]) -> np.ndarray:
    """(start, length, period) of every run in a list of words, by start and period."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    found = [runs_of(numbers[first:last]) + [first, 0, 0] for first, last in _often_repeated(numbers)]
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs in the words of each document (doc_id, text), and its text with each run cut to one period.

    Returns doc_id, n_words, runs (start and length in words, period) by start and period, and
    collapsed: the words that no run holds after its first period, joined by one space.  Words
    end at ASCII white space, and their case counts.  A null or empty text has no words, no
    runs and an empty collapsed text.  Rows are kept as they come, repeated ones too.  A text is
    searched whole in one task, whose memory grows with the text's repeated parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch.column("text")):
                raw, bounds = part.data.tobytes(), part.offsets.tolist()
                texts = [raw[a:b].split() for a, b in zip(bounds[:-1], bounds[1:])]
                runs = [text_runs(words) for words in texts]
                flat = np.concatenate(runs)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part.first : part.last],
                        pa.array([len(words) for words in texts]),
                        pa.ListArray.from_arrays(
                            pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                            pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"]),
                        ),
                        pa.array([b" ".join(_collapse(*both)).decode() for both in zip(texts, runs)], pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its run of most periods, and digests of runs and collapsed text.

    Of runs with equally many periods, the first counts, then the one of the smallest period.
    Documents without runs have nulls there.
    """
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("best"), lines.alias("lines"), "collapsed")
    return best.select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", "lines"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
