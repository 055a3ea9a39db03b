"""Find benchmark passages in training documents, changed words included.

Passages and documents are compared by spaced seeds: hashes over a window of
words that leave out some fixed positions. A replaced word at such a position
doesn't change the seed, so one of a few masks still hits. Around each hit the
two texts are laid side by side and the overlap is extended as far as most
words agree.

The seeds of the benchmark are sent to every worker in blocks of limited size,
and each block is held against all documents where they lie: nothing of the
corpus is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bytehash import prefix_hashes, range_hashes, ranges, scramble, text_chunks

# Wherever a fifth of 10 or more words is changed, one of these masks still fits between the changes.
MASKS = ("1101011", "110111", "111000101")
_LEAST_MASKED = 10
# Shorter passages are looked up whole. Each mask leaves out every third word, starting at another place.
SHORT_MASKS = ("110110110", "101101101", "011011011")
_LEAST_CHANGED = 5
_CANDIDATES = 20_000
# A character of a script written without spaces, or else a mark, space or symbol beyond ASCII.
_APART = (
    r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"
    r"|[^\x00-\x7F\p{L}\p{M}\p{N}]"
)
_BLOCK_BYTES = 32 << 20
_TABLE_BITS = 22

_IN_WORD = np.ones(256, bool)
_IN_WORD[:128] = [chr(c).isalnum() for c in range(128)]
_MIXERS = np.random.default_rng(77).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _spaced(text_col: str) -> Column:
    """Lower-case text in which every border between words has an ASCII character."""
    text = F.lower(text_col)
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(F.regexp_replace(text, _APART, " $1 "))


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of some joined texts, and where each text's words begin and end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    borders = bounds[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    cut = borders[inside[borders] & inside[borders + 1]]  # a word ends where its text ends
    opens[cut] = closes[cut] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return range_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, bounds)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, len(mask), np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            total += words[place : place + count] * _MIXERS[place]
    return scramble(total)


class Benchmark:
    """Seeds of some passages, ready to be looked up."""

    def __init__(self, texts: list[str], least_words: int) -> None:
        data = [t.encode() for t in texts]
        bounds = np.concatenate(([0], np.cumsum([len(d) for d in data]))).astype(np.int64)
        self.words, self.bounds = _words(np.frombuffer(b"".join(data), np.uint8), bounds)
        sizes = np.diff(self.bounds)
        short = {int(n) for n in sizes if least_words <= n < _LEAST_MASKED}
        # A changed word is more than a fifth of fewer than five, so those have to match exactly.
        self.masks = [*MASKS, *sorted({m[:n] if n >= _LEAST_CHANGED else "1" * n for m in SHORT_MASKS for n in short})]
        seeds, items, places, kinds = [], [], [], []
        for kind, mask in enumerate(self.masks):
            fits = (sizes >= max(least_words, _LEAST_MASKED)) if kind < len(MASKS) else (sizes == len(mask))
            at = ranges(self.bounds[:-1][fits], self.bounds[1:][fits] - len(mask) + 1)
            seeds.append(_seeds(self.words, mask)[at])
            items.append(np.repeat(np.flatnonzero(fits), (sizes - len(mask) + 1)[fits]))
            places.append(at)
            kinds.append(np.full(len(at), kind))
        seeds, items, places = np.concatenate(seeds), np.concatenate(items), np.concatenate(places)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.items = seeds[order], items[order]
        self.places = places[order] - self.bounds[self.items]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.seeds >> np.uint64(64 - _TABLE_BITS)] = True

    def overlaps(self, words: np.ndarray, bounds: np.ndarray, share: float, least: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, passage, first word, words and equal words of each overlap in some texts."""
        found = []
        for mask in self.masks:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.table[seeds >> np.uint64(64 - _TABLE_BITS)])
            low = np.searchsorted(self.seeds, seeds[at], "left")
            high = np.searchsorted(self.seeds, seeds[at], "right")
            entry = ranges(low, high)
            at = np.repeat(at, high - low)
            row = np.searchsorted(bounds, at, "right") - 1
            whole = at + len(mask) <= bounds[row + 1]
            shift = at - bounds[row] - self.places[entry]
            # Repeated words hit the same place of a passage many times.
            hits = np.unique(np.stack((row, self.items[entry], shift), axis=1)[whole], axis=0)
            for first in range(0, len(hits), _CANDIDATES):
                some = hits[first : first + _CANDIDATES]
                found.append(some[self._may_overlap(words, bounds, some, share, least)])
        if not found:
            return
        for row, item, shift in np.unique(np.concatenate(found), axis=0).tolist():
            text = words[bounds[row] : bounds[row + 1]]
            passage = self.words[self.bounds[item] : self.bounds[item + 1]]
            first = max(0, shift)
            text = text[first : shift + len(passage)]
            equal = text == passage[first - shift : first - shift + len(text)]
            start, end = longest_overlap(equal, share)
            if end - start >= min(least, len(passage)):
                yield row, item, first + start, end - start, int(equal[start:end].sum())

    def _may_overlap(self, words: np.ndarray, bounds: np.ndarray, hits: np.ndarray, share: float, least: int) -> np.ndarray:
        """Whether enough words are equal for an overlap, wherever they stand."""
        row, item, shift = hits.T
        sizes = self.bounds[item + 1] - self.bounds[item]
        first, end = np.maximum(0, shift), np.minimum(shift + sizes, bounds[row + 1] - bounds[row])
        in_text, in_passage = bounds[row] + first, self.bounds[item] + first - shift
        equal = words[ranges(in_text, in_text + end - first)] == self.words[ranges(in_passage, in_passage + end - first)]
        sums, ends = np.concatenate(([0], np.cumsum(equal))), np.cumsum(end - first)
        return sums[ends] - sums[ends - (end - first)] >= share * np.minimum(least, sizes) - 1e-6


def longest_overlap(equal: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch in which at least `share` of the places are equal."""
    sums = np.concatenate(([0.0], np.cumsum(equal - share))) + 1e-9 * np.arange(len(equal) + 1)
    lowest = np.minimum.accumulate(sums)
    start = np.searchsorted(-lowest, -sums, "left")  # first place from which the sum hasn't fallen
    end = int(np.argmax(np.arange(len(sums)) - start))
    return int(start[end]), end


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, least_words: int) -> Iterator[tuple[list, Benchmark]]:
    rows = benchmark.select(F.col(id_col).alias("id"), _spaced(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // _BLOCK_BYTES
    for part in range(parts):
        block = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).distinct().collect()
        yield [r.id for r in block], Benchmark([r.text for r in block], least_words)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    share: float = 0.8,
    least: int = 13,
    least_words: int = 1,
) -> DataFrame:
    """Every overlap of a document with a benchmark passage.

    An overlap has at least `least` words, or those of a shorter passage, of
    which the given share are equal in order; case and punctuation don't count.
    In scripts written without spaces, each character counts as a word.
    Returns the document's id, `item_id`, `first_word` and `n_words` in the
    document and `n_equal`. A document that holds a passage several times has
    several rows. Passages without words, null ones too, are nowhere found; a
    higher `least_words` leaves out short ones, which may stand in many texts. Null or empty documents
    have no overlap; rows with null or repeated ids are judged one by one. Other
    columns are ignored.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), _spaced(text_col).cast("binary").alias("text")).where("text is not null")
    spark, found = docs.sparkSession, None
    for ids, block in _blocks(benchmark, item_col, item_text_col, least_words):
        sent = spark.sparkContext.broadcast(block)
        names = pa.array(ids)

        def each(batches: Iterator[pa.RecordBatch], sent=sent, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, bounds in text_chunks(batch.column("text")):
                    hits = list(sent.value.overlaps(*_words(data, bounds), share, least))
                    if hits:
                        row, item, *rest = (pa.array(x, pa.int64()) for x in zip(*hits, strict=True))
                        ids = batch.column("id").slice(first).take(row)
                        yield pa.RecordBatch.from_arrays([ids, names.take(item), *rest], ["id", "item", "first", "words", "equal"])

        part = rows.mapInArrow(each, f"id {kind}, item {item_kind.simpleString()}, first bigint, words bigint, equal bigint")
        found = part if found is None else found.unionByName(part)
    return found.toDF(id_col, "item_id", "first_word", "n_words", "n_equal")


def without_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    share: float = 0.8,
    least: int = 13,
    least_words: int = 5,
) -> DataFrame:
    """The rows of `docs` that overlap with no benchmark passage, all columns unchanged.

    Overlaps are those of `find_overlaps` with passages of `least_words` words or
    more: that a text holds a name or a short answer doesn't make it a leak. Rows are judged one by one, whatever
    their ids, and nothing is shuffled.
    """
    for _, block in _blocks(benchmark, item_col, item_text_col, least_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def each(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, _, data, bounds in text_chunks(batch.column(batch.num_columns - 1)):
                    for row, *_ in sent.value.overlaps(*_words(data, bounds), share, least):
                        clean[first + row] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(clean))

        lowered = F.coalesce(_spaced(text_col), F.lit("")).cast("binary").alias("lowered for comparison")
        docs = docs.select("*", lowered).mapInArrow(each, docs.schema)
    return docs
