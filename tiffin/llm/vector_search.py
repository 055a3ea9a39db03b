"""Exact top-k search by inner product with vector-approximation files.

Each block of vectors is kept twice: exactly, and as a grid of coarse cells of
one byte a component. A query scans the cells first. They bound every score
from below and above, so most vectors are ruled out unseen; the exact vectors
of the others are read in the order of their bounds until no bound left can
reach the k-th best score found.

Queries are taken in blocks of a fixed number, each sent to all workers and
scanned against every vector. A block of queries keeps only its k best
candidates per task, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.storage import snapshot

_QUERIES_AT_ONCE = 256


class Approximation:
    """Integer vectors of one length with their one-byte cells."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.exact = vectors.astype(np.int64)
        self.low = vectors.min(axis=0)
        self.width = np.maximum(1.0, np.ceil((vectors.max(axis=0) - self.low + 1) / 256))
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upper bound of each inner product, a row for each query, and how far the lower one is below.

        A margin covers rounding, so bounds hold for components of any size.
        """
        base = (queries * self.width) @ self.cells.T.astype(np.float64) + (queries @ self.low)[:, None]
        spread = queries * (self.width - 1)
        up, down = np.maximum(spread, 0).sum(axis=1), np.minimum(spread, 0).sum(axis=1)
        size = np.abs(queries) @ (np.abs(self.low) + 256 * self.width)
        margin = 0.5 + size * (queries.shape[1] + 8) * 2.0**-50
        return base + (up + margin)[:, None], up - down + 2 * margin


def search_block(
    block: Approximation, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's k best vectors in a block; ties go to the smaller id."""
    upper, gap = block.bounds(queries)
    for number, query in enumerate(queries.astype(np.int64)):
        above = np.where(ids == own[number], -np.inf, upper[number])
        sure = np.partition(above, -k)[-k] - gap[number] if len(above) > k else -np.inf
        rows = np.flatnonzero((above >= sure) & (above > -np.inf))
        rows = rows[np.argsort(-above[rows], kind="stable")]
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(rows), 8 * k):
            if len(best) == k and above[rows[start]] < best[-1]:
                break  # no vector left can reach the k-th score
            part = rows[start : start + 8 * k]
            best_ids, best = _top(
                np.concatenate((best_ids, ids[part])), np.concatenate((best, block.exact[part] @ query)), k
            )
        yield best_ids, best


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _by_length(rows: pd.DataFrame, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vector names and integer components of the vectors of each length."""
    sizes = rows["vector"].map(len)
    return {
        int(n): (
            part["id"].to_numpy(np.int64),
            part["name"].to_numpy(np.int64),
            np.floor(scale * np.stack(part["vector"].to_list()).astype(np.float64)),
        )
        for n, part in rows.groupby(sizes)
    }


def _best_of(queries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]], k: int, scale: float):
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for size, (ids, _, vectors) in _by_length(batch, scale).items():
                if size not in queries:
                    continue
                own, _, asked = queries[size]
                block = Approximation(vectors)
                for start in range(0, len(own), _QUERIES_AT_ONCE):
                    part = slice(start, start + _QUERIES_AT_ONCE)
                    for number, found in enumerate(search_block(block, ids, asked[part], own[part], k), start):
                        if (held := best.get((size, number))) is not None:
                            found = _top(*(np.concatenate(x) for x in zip(held, found, strict=True)), k)
                        best[size, number] = found
        if best:
            times = [len(ids) for ids, _ in best.values()]
            own, name = (np.repeat([queries[n][i][q] for n, q in best], times) for i in (0, 1))
            ids, scores = (np.concatenate(x) for x in zip(*best.values(), strict=True))
            yield pd.DataFrame({"query_id": own, "name": name, "vec_id": ids, "score": scores})

    return each


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: float = 256.0,
    block: int = 4096,
) -> DataFrame:
    """The k rows with the highest integer inner product for each query.

    Components are compared as floor(scale * x), which together must leave
    scores within 64 bits. Both tables have `id_col` and `vector_col`. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id,
    and fewer rows come back where fewer exist. A query is never matched with
    rows of its own id. Rows with a null id, an empty or null vector, or a null
    or non-finite component take no part, and vectors are compared only with
    vectors of the same length. A vector that is there twice can be found
    twice; an id that asks with several vectors gets a list for each. Other
    columns are ignored.

    `block` is the number of queries sent out at a time: more queries take more
    passes, not more memory.
    """
    usable = "id is not null and size(vector) > 0 and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    named = [*pick, F.xxhash64(vector_col).alias("name")]
    candidates = vectors.select(*named).where(usable)
    asked = snapshot(queries.select(*named).where(usable).distinct())
    passes = max(1, -(-asked.count() // block))
    found = []
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id", "name"), F.lit(passes)) == number).toPandas()
        sent = _by_length(part, scale) if len(part) else {}
        found.append(candidates.mapInPandas(_best_of(sent, k, scale), "query_id bigint, name bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id", "name").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
