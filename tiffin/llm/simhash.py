"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most d bits share at least 8 - d of their 8
bytes, position by position. An inverted index over byte positions therefore
finds every such pair: its postings are keyed by four positions with their
values, enough sets of four for any 8 - d shared bytes to contain one. Within
a posting list the shared bytes of each pair are tallied, pairs below the
guaranteed count are dropped, and the rest are checked bit by bit.

Equal fingerprints are merged before the search, and a posting list hands on
only links that connect parts not yet connected within it, at most one less
than its members. Copies by the thousand stay linear that way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.components import smallest_reachable
from tiffin.storage import snapshot

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = _WORD.findall((text or "").translate(_UPPER_TO_LOWER))
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - shingle + 1)
    grams = map(" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else (" ".join(words),)
    hashes = np.fromiter((digest(g, 42) for g in grams), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view(np.int64)[0])


def _position_sets(shared: int, size: int = 4) -> list[tuple[int, ...]]:
    """Few sets of byte positions such that any `shared` of 8 positions contain one."""
    size = min(size, shared)
    open_sets = set(combinations(range(8), shared))
    chosen = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(o) for o in open_sets))
        chosen.append(best)
        open_sets = {o for o in open_sets if not set(best) <= set(o)}
    return chosen


def _fingerprints_of(shingle: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "print"])

    return each


def _postings_of(sets: list[tuple[int, ...]]):
    masks = [sum(0xFF << (8 * p) for p in s) for s in sets]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for number, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(prints), number, np.int32)),
                        pa.array((prints.view(np.uint64) & np.uint64(mask)).view(np.int64)),
                        pa.array(prints),
                    ],
                    ["positions", "bytes", "print"],
                )

    return each


def _close(a: np.ndarray, b: np.ndarray, shared: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two lists that share enough positional bytes and differ in few bits."""
    apart = a[:, None] ^ b[None, :]
    tally = (apart.view(np.uint8).reshape(len(a), len(b), 8) == 0).sum(axis=2, dtype=np.uint8)
    left, right = np.nonzero(tally >= shared)
    near = np.bitwise_count(apart[left, right]) <= bits
    return left[near], right[near]


def _spanning_links(prints: np.ndarray, shared: int, bits: int) -> list[np.ndarray]:
    """Links that connect whatever close pairs connect within one posting list."""
    parts = np.arange(len(prints))
    links = []
    for i in range(0, len(prints), _BLOCK):
        for j in range(i, len(prints), _BLOCK):
            left, right = _close(prints[i : i + _BLOCK], prints[j : j + _BLOCK], shared, bits)
            left, right = left + i, right + j
            while len(left):
                apart = parts[left] != parts[right]
                left, right = left[apart], right[apart]
                if not len(left):
                    break
                # One link for each part that can join a part with a smaller number.
                high = np.maximum(parts[left], parts[right])
                low = np.minimum(parts[left], parts[right])
                joined, at = np.unique(high, return_index=True)
                links.append(np.stack((prints[left[at]], prints[right[at]])))
                onto = np.arange(len(prints))
                onto[joined] = low[at]
                while not np.array_equal(onto, onto[onto]):
                    onto = onto[onto]
                parts = onto[parts]
    return links


def _links_of(shared: int, bits: int):
    def emit(key: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Links within each group of neighbouring rows with equal keys."""
        edges = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]).any(axis=1), [True])))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count(a ^ b) <= bits
        links = [np.stack((a[near], b[near]))]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            links += _spanning_links(prints[start : start + size], shared, bits)
        return np.concatenate(links, axis=1).view(np.int64)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            more = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("positions", "bytes")], axis=1)
            key = np.concatenate((key, more))
            prints = np.concatenate((prints, batch.column("print").to_numpy().view(np.uint64)))
            last = int(np.argmax((key == key[-1]).all(axis=1)))  # the last group may go on in the next batch
            if last:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in emit(key[:last], prints[:last])], ["a", "b"])
                key, prints = key[last:], prints[last:]
        if len(key):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in emit(key, prints)], ["a", "b"])

    return each


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: the id, `fingerprint` (bigint) and
    `component_id`, the smallest id that links of at most `max_bits` (0 to 7)
    differing bits lead to, directly or through other documents. Texts without
    words, null ones included, have fingerprint zero and link like any other.
    Rows with a null id take part as links but are never a component's id
    unless it has no other row. Other columns are ignored.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    shared = 8 - max_bits
    kind = docs.schema[id_col].dataType.simpleString()
    prints = snapshot(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _fingerprints_of(shingle), f"id {kind}, print bigint"
        )
    )
    firsts = prints.groupBy("print").agg(F.min("id").alias("first"))
    links = (
        firsts.select("print")
        .mapInArrow(_postings_of(_position_sets(shared)), "positions int, bytes bigint, print bigint")
        .repartition("positions", "bytes")
        .sortWithinPartitions("positions", "bytes")
        .mapInArrow(_links_of(shared, max_bits), "a bigint, b bigint")
    )
    roots = smallest_reachable(links).withColumnRenamed("node", "print")
    groups = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Documents without near duplicates: one row of each group stays, all its columns unchanged.

    It is the row with the smallest id. A null id comes after all others; rows
    that share an id are told apart by their text, and of rows that repeat both,
    any one stays.
    """
    # The row travels as one value, so none of its columns can clash with those used here.
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.struct(F.isnull("doc_id").alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content")).alias("place"),
    )
    groups = near_duplicates(rows.select("place", F.col("row.text").alias("text")), "place", "text", shingle, max_bits)
    kept = groups.where("place <=> component_id").groupBy("place").count()
    found = rows.join(kept, "place")
    single = found.where("count = 1").select("row")
    repeated = found.where("count > 1").dropDuplicates(["place"]).select("row")
    return single.unionByName(repeated).select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))
