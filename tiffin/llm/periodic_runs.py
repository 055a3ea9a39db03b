"""Find stretches of text that repeat the same words over and over.

The words of many texts are compressed into one grammar (Re-Pair): pairs of
neighbours that occur again are replaced by a new symbol, the commonest first, until
no pair repeats; what is left of each text is then joined two by two. Every symbol
thus stands for a piece of text made of two smaller pieces. A run of repeated words
lies in a single word's symbol or crosses the seam of exactly one smallest symbol that
holds it. So runs are sought at seams only, once for each symbol, and are then
copied to all places where the symbol was put. Pieces of one run that were found
in several symbols are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bytehash import prefix_sums, range_hashes, ranges, scramble, text_chunks

LEAST_WORDS = 6
LEAST_REPEATS = 4
_AT_ONCE = 1 << 20
_NO_RUNS = np.empty((0, 3), np.int64)


def _stretch(prefixes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from a and from b on are equal, onwards (step 1) or backwards (step -1)."""
    low, high = np.zeros_like(most), most.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        half = (low[open_] + high[open_] + 1) // 2
        x, y = a[open_], b[open_]
        if step > 0:
            same = range_hashes(prefixes, x, x + half) == range_hashes(prefixes, y, y + half)
        else:
            same = range_hashes(prefixes, x - half, x) == range_hashes(prefixes, y - half, y)
        low[open_] = np.where(same, half, low[open_])
        high[open_] = np.where(same, high[open_], half - 1)
    return low


def _runs_at_seams(words: np.ndarray, prefixes: np.ndarray, start: np.ndarray, seam: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs within start:end around each seam, as numbers of the seam and rows of start, end and period.

    A run of four periods or more has two of them on one side of the seam, so only
    periods with two equal stretches next to it are possible.
    """
    found = []
    for room, side in ((end - seam, 1), (seam - start, -1)):
        most = np.minimum(room // 2, (end - start) // LEAST_REPEATS)
        most[end - start < LEAST_WORDS] = 0
        until = np.cumsum(most)
        for first in range(0, int(until[-1]) if len(until) else 0, _AT_ONCE):
            pick = np.arange(first, min(first + _AT_ONCE, until[-1]))
            node = np.searchsorted(until, pick, "right")
            period = pick - (until[node] - most[node]) + 1
            a = seam[node] if side > 0 else seam[node] - 2 * period
            for last in (0, 1):  # cheap looks at the first and the last word
                at = a + last * (period - 1)
                same = words[at] == words[at + period]
                node, period, a = node[same], period[same], a[same]
            same = range_hashes(prefixes, a, a + period) == range_hashes(prefixes, a + period, a + 2 * period)
            node, period, a = node[same], period[same], a[same]
            left = _stretch(prefixes, a, a + period, a - start[node], -1)
            right = _stretch(prefixes, a, a + period, end[node] - a - period, 1)
            runs = np.stack([a - left, a + period + right, period], axis=1)
            long = runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            found.append((node[long], runs[long]))
    if not found:
        return np.empty(0, np.int64), _NO_RUNS
    node, runs = (np.concatenate(part) for part in zip(*found, strict=True))
    # A stretch that has several of these periods has them as multiples of the smallest.
    order = np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0], node))
    node, runs = node[order], runs[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return node[new], runs[new]


def _commonest(symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose pair of neighbours is replaced next, and a number for each distinct pair.

    A pair goes where it repeats and is commoner than the pairs that overlap it there.
    Pairs that are about equally common are ranked at random, so that in any text
    about a third of the places go at once.
    """
    at = np.flatnonzero(~last[:-1])
    keys = symbols[at] * (symbols.max() + 1) + symbols[at + 1]
    crowd = (scramble(keys.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
    again = np.bincount(crowd)[crowd] > 1
    at, keys = at[again], keys[again]
    _, pair, count = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.zeros(len(symbols) + 1, np.int64)
    repeats = count[pair] > 1
    order = np.random.default_rng(len(count)).permutation(len(count)) + 1
    rank[at[repeats]] = (np.log2(count).astype(np.int64) * (len(count) + 1) + order)[pair[repeats]]
    best = (rank > 0) & (rank >= np.roll(rank, 1)) & (rank >= np.roll(rank, -1))
    # Of neighbouring places with the same pair, as in "a a a a", every second one goes.
    places = np.arange(len(best))
    begins = np.maximum.accumulate(np.where(best & ~np.roll(best, 1), places, 0))
    chosen = np.flatnonzero(best & ((places - begins) % 2 == 0))
    return chosen, np.unique(rank[chosen], return_inverse=True)[1]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every run of several texts, as rows of start, end and period, ordered by start and period.

    `words` has a number for each word, text i being words[bounds[i]:bounds[i + 1]].
    A run has its smallest period four times or more and six words or more, and
    no word next to it continues the period.
    """
    if not len(words):
        return _NO_RUNS
    prefixes = prefix_sums(scramble(words.astype(np.uint64) + np.uint64(1)))
    symbols, start = words.astype(np.int64), np.arange(len(words))
    end = start + 1
    last = np.zeros(len(words), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    found = [_NO_RUNS]
    repeated = True
    while not last.all():
        chosen, pair = _commonest(symbols, last) if repeated else (None, None)
        if repeated and not len(chosen):
            repeated = False
        if not repeated:  # every second one, counted from the start of its text
            begins = np.maximum.accumulate(np.where(np.concatenate(([True], last[:-1])), np.arange(len(last)), 0))
            chosen = np.flatnonzero(((np.arange(len(last)) - begins) % 2 == 0) & ~last)
            pair = np.arange(len(chosen))
        _, example = np.unique(pair, return_index=True)
        of = chosen[example]
        node, runs = _runs_at_seams(words, prefixes, start[of], end[of], end[of + 1])
        if len(node):
            # Copy each pair's runs to all places where the pair was replaced.
            first, until = np.searchsorted(node, pair), np.searchsorted(node, pair, "right")
            copies = runs[ranges(first, until)]
            copies[:, :2] += np.repeat(start[chosen] - start[of][pair], until - first)[:, None]
            found.append(copies)
        symbols[chosen] = symbols.max() + 1 + pair
        end[chosen], last[chosen] = end[chosen + 1], last[chosen + 1]
        stay = np.ones(len(symbols), bool)
        stay[chosen + 1] = False
        symbols, start, end, last = symbols[stay], start[stay], end[stay], last[stay]
    return _exact(words, _merged(np.concatenate(found)))


def _merged(runs: np.ndarray) -> np.ndarray:
    """Join pieces that share a period and overlap by at least that much."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    if not len(runs):
        return runs
    start, end, period = runs.T
    number = np.cumsum(np.concatenate(([0], period[1:] != period[:-1])))
    shift = number * (end.max() + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate(([True], (number[1:] != number[:-1]) | (start[1:] + shift[1:] > reach[:-1] - period[1:])))
    firsts = np.flatnonzero(new)
    until = reach[np.append(firsts[1:], len(runs)) - 1] - shift[firsts]
    whole = np.stack([start[firsts], until, period[firsts]], axis=1)
    whole = whole[np.lexsort((whole[:, 2], whole[:, 1], whole[:, 0]))]
    return whole[np.concatenate(([True], (whole[1:, :2] != whole[:-1, :2]).any(axis=1)))]


def _exact(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Compare the words of each run themselves, as unequal ones can share a hash."""
    out = []
    for start, end, period in runs.tolist():
        same = words[start : end - period] == words[start + period : end]
        if same.all():
            out.append((start, end, period))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], same, [0]))))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
                out.append((start + a, start + b + period, period))
    runs = np.array(sorted(out, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
    return runs


class _Numbers(dict):
    """A number for every word, in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, bounds in text_chunks(batch.column("text"), 4 << 20):
            split = [data[a:b].tobytes().split() for a, b in zip(bounds, bounds[1:])]
            joined = [w for words in split for w in words]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            at = np.concatenate(([0], np.cumsum(sizes)))
            runs = find_runs(np.fromiter(map(_Numbers().__getitem__, joined), np.int64, len(joined)), at)
            start, until, period = runs.T
            keep = np.ones(len(joined), bool)
            keep[ranges(start + period, until)] = False
            texts = [
                b" ".join(words if keep[a : a + len(words)].all() else compress(words, keep[a : a + len(words)]))
                for words, a in zip(split, at)
            ]
            row = np.searchsorted(at, start, "right") - 1
            fields = [pa.array(x, pa.int64()) for x in (start - at[row], until - start, period)]
            listed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(split) + 1)), pa.int32()),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, end - first), pa.array(sizes), listed, pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every text, and the text without the repeats.

    Words are separated by ASCII white space. A run is a stretch of six words or more
    that repeats its smallest period (`period` words) four times or more, the last
    time perhaps in part, and that no neighbouring word continues.

    Returns the id, `n_words`, `runs` (start, length and period in words, ordered by
    start and period; empty if none) and `collapsed`: the words joined by single
    spaces, of each run only the first period. One row comes back for each row;
    a null or empty text has no words. Other columns are ignored. A text is read whole,
    so its worker needs memory of about twenty times its size.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_read, schema).withColumnRenamed("id", id_col)
