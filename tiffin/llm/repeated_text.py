"""Remove text that occurs more than once anywhere in a corpus, to the byte.

A byte goes when some string of `length` bytes covers it that also starts at
another place. Comparing every suffix of the corpus would sort one entry for
each byte, many times the input. As in induced sorting, a sparse sample of
positions is settled first and the rest follows from it:

1. The least hash among the short grams of a window marks the window. Equal
   windows have equal marks, and neighbouring windows mostly share theirs, so
   a document becomes a few *runs* of windows with one mark.
2. A mark that occurs once rules out all its windows. A run that occurs twice
   as a whole is repeated as a whole; every copy but one needs nothing more.
3. Only runs that share a mark but differ, at the edges of repeated text, are
   compared window by window. They meet under their mark with their own few
   hundred bytes; runs of a mark that very many differing runs share are dealt
   out by single windows instead.

Copies are counted by partial aggregation on hashes, so a text with any number
of copies never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bytehash import gram_hashes, prefix_hashes, range_hashes, ranges, sliding_min, text_chunks
from tiffin.storage import snapshot

_GRAM = 32


class _Runs:
    """Runs of windows with one mark in the joined bytes of some documents."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int) -> None:
        self.length = length
        gram = min(_GRAM, length)
        width = length - gram + 1
        self.prefixes = prefix_hashes(data)
        grams = gram_hashes(self.prefixes, gram)
        least = sliding_min(grams, width)
        if not len(least):
            self.first = self.end = self.row = np.zeros(0, np.int64)
            self.mark = self.whole = np.zeros(0, np.uint64)
            self.loops = np.zeros(0, bool)
            return
        outside = np.zeros(len(data) + 1, np.int32)  # windows that would leave their document
        np.add.at(outside, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
        np.add.at(outside, bounds[1:], -1)
        inside = np.cumsum(outside)[: len(least)] == 0
        cuts = np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1
        first, end = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(least)]))
        kept = inside[first]
        self.first, self.end = first[kept], end[kept]
        self.mark = least[self.first]
        self.whole = range_hashes(self.prefixes, self.first, self.end - 1 + length)
        self.row = np.searchsorted(bounds, self.first, "right") - 1
        # A mark found twice within one run: the run may repeat itself.
        top = np.uint64(np.iinfo(np.uint64).max)
        around = np.concatenate((np.full(width - 1, top), top - least, np.full(width - 1, top)))
        marked = np.flatnonzero(top - sliding_min(around, width) == grams)
        twice = np.concatenate(([0], np.cumsum(grams[marked][1:] == grams[marked][:-1])))
        low = np.searchsorted(marked, self.first)
        high = np.searchsorted(marked, self.end - 1 + width) - 1
        self.loops = twice[np.minimum(high, len(twice) - 1)] > twice[np.minimum(low, len(twice) - 1)]

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and run of each window of the chosen runs."""
        starts = ranges(self.first[chosen], self.end[chosen])
        run = np.repeat(np.flatnonzero(chosen), (self.end - self.first)[chosen])
        return starts, range_hashes(self.prefixes, starts, starts + self.length), run


def _runs_of(length: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, _, data, bounds in text_chunks(batch.column("text")):
                runs = _Runs(data, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[first + runs.row]),
                        pa.array(runs.mark.view(np.int64)),
                        pa.array(runs.whole.view(np.int64)),
                        pa.array(runs.loops),
                    ],
                    ["key", "mark", "whole", "loops"],
                )

    return each


def _known(column: pa.Array, first: int, end: int) -> np.ndarray:
    """The distinct hashes in the lists of some rows."""
    return np.unique(column.slice(first, end - first).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)


def _contexts_of(length: int):
    """The bytes of each run that is to be compared."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, end, data, bounds in text_chunks(batch.column("text")):
                wanted = _known(batch.column("compared"), first, end)
                if not len(wanted):
                    continue
                runs = _Runs(data, bounds, length)
                chosen = np.isin(runs.whole, wanted)
                low, high = runs.first[chosen], runs.end[chosen] - 1 + length
                ends = np.concatenate(([0], np.cumsum(high - low)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.mark[chosen].view(np.int64)),
                        pa.array(keys[first + runs.row[chosen]]),
                        pa.array(runs.whole[chosen].view(np.int64)),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(low), [None, pa.py_buffer(ends), pa.py_buffer(data[ranges(low, high)])]
                        ).cast(pa.binary()),
                    ],
                    ["mark", "key", "whole", "context"],
                )

    return each


def _repeats_within(length: int):
    """For runs in the order of their marks, the ranges of windows that another run of the mark has too."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        contexts = rows.column("context").combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(contexts.buffers()[1], np.int64)[contexts.offset : contexts.offset + len(contexts) + 1]
        data = np.frombuffer(contexts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        starts = ranges(bounds[:-1], bounds[1:] - length + 1)
        row = np.repeat(np.arange(len(rows)), np.diff(bounds) - length + 1)
        prefixes = prefix_hashes(data)
        hashes = range_hashes(prefixes, starts, starts + length)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(hashes), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        fresh = np.concatenate(([True], row[1:] != row[:-1]))
        opens = np.flatnonzero(again & (fresh | ~np.concatenate(([False], again[:-1]))))
        closes = np.flatnonzero(again & (np.concatenate((fresh[1:], [True])) | ~np.concatenate((again[1:], [False]))))
        at = row[opens]
        return pa.RecordBatch.from_arrays(
            [
                rows.column("key").combine_chunks().take(pa.array(at)),
                rows.column("whole").combine_chunks().take(pa.array(at)),
                pa.array(starts[opens] - bounds[at]),
                pa.array(starts[closes] + 1 - bounds[at]),
            ],
            ["key", "whole", "first", "end"],
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), 5000):
                part = batch.slice(start, 5000)
                held.append(part)
                mark = part.column("mark").to_numpy()
                if mark[-1] == held[0].column("mark")[0].as_py():
                    continue
                last = int(np.searchsorted(mark, mark[-1]))  # this mark may go on in the next part
                done = pa.Table.from_batches([*held[:-1], part.slice(0, last)])
                held = [part.slice(last)]
                if len(done):
                    yield settle(done)
        if held:
            yield settle(pa.Table.from_batches(held))

    return each


def _windows_of(length: int):
    """The hash of each window of the runs under crowded marks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, end, data, bounds in text_chunks(batch.column("text")):
                wanted = _known(batch.column("crowded"), first, end)
                if not len(wanted):
                    continue
                runs = _Runs(data, bounds, length)
                _, hashes, run = runs.windows(np.isin(runs.whole, wanted))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first + runs.row[run]]), pa.array(hashes.view(np.int64))], ["key", "window"]
                )

    return each


def _kept_of(length: int):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in text_chunks(batch.column("text")):
                repeated = _known(batch.column("repeated"), first, end)
                crowded = _known(batch.column("crowded"), first, end)
                parts = batch.column("parts").slice(first, end - first).flatten()
                change = np.zeros(len(data) + 1, np.int32)
                if len(repeated) or len(crowded) or len(parts):
                    runs = _Runs(data, bounds, length)
                    whole = np.isin(runs.whole, repeated)
                    np.add.at(change, runs.first[whole], 1)
                    np.add.at(change, runs.end[whole] - 1 + length, -1)
                    if len(crowded):
                        starts, hashes, _ = runs.windows(np.isin(runs.whole, crowded) & ~whole)
                        starts = starts[np.isin(hashes, _known(batch.column("windows"), first, end))]
                        np.add.at(change, starts, 1)
                        np.add.at(change, starts + length, -1)
                    if len(parts):
                        name, low, high = (parts.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                        order = np.argsort(runs.whole)
                        left = np.searchsorted(runs.whole[order], name.view(np.uint64), "left")
                        right = np.searchsorted(runs.whole[order], name.view(np.uint64), "right")
                        at = runs.first[order[ranges(left, right)]]
                        part = np.repeat(np.arange(len(name)), right - left)
                        np.add.at(change, at + low[part], 1)
                        np.add.at(change, at + high[part] - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept, spans = [], []
                for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                    part = gone[low:high]
                    if part.any():
                        edges = np.flatnonzero(np.diff(np.concatenate(([0], part.view(np.int8), [0]))))
                        spans.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                        kept.append(data[low:high][~part].tobytes())
                    else:
                        spans.append([])
                        kept.append(data[low:high].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, end - first),
                        pa.array(bounds[1:] - bounds[:-1]),
                        pa.array(spans, span),
                        pa.array(kept, pa.binary()),
                    ],
                    ["id", "n_bytes", "removed", "kept"],
                )

    return each


def remove_repeated_text(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 200,
    crowd: int = 50_000,
) -> DataFrame:
    """Each document without the bytes that repeated strings of `length` bytes cover.

    Returns one row per input row: the id, `n_bytes` of the UTF-8 text,
    `removed` (the maximal removed byte ranges, in order) and `kept` (the other
    bytes, joined; binary, since a cut may split a character). All copies lose
    their repeated text, the first included. A null text counts as empty; a
    text shorter than `length` is kept. Null or repeated ids are fine: every row
    is judged by its text, and equal rows repeat each other. Other columns are
    ignored.

    `crowd` is the number of runs with one mark above which they are compared
    by single windows across tasks rather than in one task; results are the same.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.when(F.col(id_col).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_col)).alias("key"),
        text.alias("text"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    hashes = F.array().cast("array<bigint>")

    runs = rows.select("key", "text").mapInArrow(
        _runs_of(length), "key bigint, mark bigint, whole bigint, loops boolean"
    )
    marks = (
        runs.groupBy("mark")
        .agg(
            F.count("*").alias("runs"),
            F.min("whole").alias("low"),
            F.max("whole").alias("high"),
            F.max("loops").alias("loops"),
        )
        .where("runs > 1 or loops")
        .select("mark", F.expr("runs = 1 or low <> high").alias("differ"), (F.col("runs") > crowd).alias("crowded"))
    )
    shared = snapshot(runs.drop("loops").join(marks, "mark"))
    copies = (
        shared.where("differ")
        .groupBy("mark", "whole")
        .agg(F.count("*").alias("copies"), F.min("key").alias("speaker"))
    )
    # A run with copies is repeated; one of its copies speaks for it where runs differ.
    settled = snapshot(
        shared.where("differ")
        .join(copies, ["mark", "whole"])
        .selectExpr("key", "whole", "copies > 1 as again", "key = speaker as compare", "crowded")
        .unionByName(shared.where("not differ").selectExpr("key", "whole", "true again", "false compare", "false crowded"))
        .groupBy("key")
        .agg(
            F.collect_set(F.expr("if(again, whole, null)")).alias("repeated"),
            F.collect_set(F.expr("if(compare and not crowded, whole, null)")).alias("compared"),
            F.collect_set(F.expr("if(compare and crowded, whole, null)")).alias("crowded"),
        )
    )
    # The texts are dealt out by key once; every join below reads the same shuffle.
    parts = (
        rows.join(settled.where("size(compared) > 0").select("key", "compared"), "key")
        .mapInArrow(_contexts_of(length), "mark bigint, key bigint, whole bigint, context binary")
        .repartition("mark")
        .sortWithinPartitions("mark")
        .mapInArrow(_repeats_within(length), "key bigint, whole bigint, first bigint, end bigint")
        .groupBy("key")
        .agg(F.collect_list(F.struct("whole", "first", "end")).alias("parts"))
    )
    windows = rows.join(settled.where("size(crowded) > 0").select("key", "crowded"), "key").mapInArrow(
        _windows_of(length), "key bigint, window bigint"
    )
    again = windows.groupBy("window").count().where("count > 1").select("window")
    found = windows.join(again, "window").groupBy("key").agg(F.collect_set("window").alias("windows"))
    no_parts = F.array().cast("array<struct<whole:bigint,first:bigint,end:bigint>>")
    return (
        rows.join(settled.select("key", "repeated", "crowded"), "key", "left")
        .join(parts, "key", "left")
        .join(found, "key", "left")
        .select(
            "id",
            "text",
            *(F.coalesce(c, hashes).alias(c) for c in ("repeated", "crowded", "windows")),
            F.coalesce("parts", no_parts).alias("parts"),
        )
        .mapInArrow(
            _kept_of(length), f"id {id_type}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
        )
        .withColumnRenamed("id", id_col)
    )
