"""Judge URLs by many rules at once.

Rules are wildcard patterns. All of them are packed, one bit for each position in
a pattern, into a row of 64-bit words that says how far every pattern has matched.
A byte of a URL moves all patterns on together: shift every bit by one, and keep
those whose pattern has this byte next (Shift-And). A position before a `*` also
keeps its own bit. Many URLs are read side by side with numpy.

Patterns are packed in order of precedence, so the first one that has matched to
its end decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bytehash import text_chunks

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END_OF_HOST = b"\xff"  # no UTF-8 text has this byte
_STATE_BYTES = 4 << 20


@dataclass(frozen=True)
class Rule:
    """`allow` or `block` for a host with its subdomains and the start of a path, such as `example.net/en/`."""

    verdict: str
    place: str

    def pattern(self) -> bytes:
        host, slash, path = self.place.partition("/")
        return b"*." + _quoted(host.translate(str.maketrans(_UPPER, _LOWER))) + _END_OF_HOST + _quoted(slash + path) + b"*"


# Hosts, and hosts with paths, that rarely hold prose.
UNWANTED = (
    "*.ads.*", "*.ads-*", "*-ads.*", "*.adserver.*", "*.tracking.*", "*.doubleclick.*", "*.popunder*",
    "*.casino*", "*-casino*", "*.poker*", "*.slots*", "*.betting*", "*.jackpot*",
    "*.spam*", "*-spam*", "*.porn*", "*.xxx.*", "*.escort*", "*.warez*", "*.torrent*",
    "*/login", "*/login/*", "*/signin", "*/cart", "*/cart/*", "*/checkout/*", "*/wp-admin/*",
)


def _pattern(glob: str) -> bytes:
    """A wildcard pattern for a host, or for a host and a whole path from the first slash on."""
    host, slash, path = glob.partition("/")
    return host.encode() + _END_OF_HOST + (slash + path if slash else "*").encode()


def _quoted(text: str) -> bytes:
    """The text as a pattern that only matches itself."""
    return b"".join(b"\\" + bytes([b]) if b in b"*?\\" else bytes([b]) for b in text.encode())


class Automaton:
    """Finds the first of many patterns that matches a whole text.

    In a pattern, `*` stands for any bytes, `?` for one byte, and a backslash
    takes the next byte literally.
    """

    def __init__(self, patterns: Sequence[bytes]) -> None:
        follows: list[tuple[int, int | None]] = []  # bit and the byte it stands for, None for any
        stays, starts, ends = [], [], []
        at = 0
        for pattern in patterns:
            starts.append(at)
            rest = iter(pattern)
            for byte in rest:
                if byte == ord("*"):
                    stays.append(at)
                    continue
                at += 1
                follows.append((at, None if byte == ord("?") else next(rest, byte) if byte == ord("\\") else byte))
            ends.append(at)
            at += 1
        self.words = -(-at // 64) or 1
        self.moves = np.zeros((256, self.words), np.uint64)
        for bit, byte in follows:
            rows = slice(None) if byte is None else byte
            self.moves[rows, bit // 64] |= np.uint64(1 << bit % 64)
        self.stays, self.starts = self._mask(stays), self._mask(starts)
        self.ends = np.array(ends, np.int64)

    def _mask(self, bits: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for bit in bits:
            out[bit // 64] |= np.uint64(1 << bit % 64)
        return out

    def first_match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of the first matching pattern of each text, or -1; text i is data[bounds[i]:bounds[i + 1]]."""
        out = np.full(len(bounds) - 1, -1, np.int64)
        if not len(self.ends):
            return out
        longest_first = np.argsort(bounds[:-1] - bounds[1:], kind="stable")
        side_by_side = max(1, _STATE_BYTES // (8 * self.words))
        for at in range(0, len(longest_first), side_by_side):
            rows = longest_first[at : at + side_by_side]
            state = self._run(data, bounds[rows], bounds[rows + 1] - bounds[rows])
            for first in range(0, len(rows), 4096):
                part = state[first : first + 4096]
                ended = (part[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
                out[rows[first : first + 4096]] = np.where(ended.any(axis=1), ended.argmax(axis=1), -1)
        return out

    def _run(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """State after each text; texts come longest first."""
        state = np.repeat(self.starts[None], len(begins), axis=0)
        left = len(begins)
        for step in range(int(sizes[0]) if left else 0):
            while sizes[left - 1] <= step:
                left -= 1
            here = state[:left]
            moved = here << np.uint64(1)
            moved[:, 1:] |= here[:, :-1] >> np.uint64(63)
            moved &= self.moves[data[begins[:left] + step]]
            here &= self.stays
            here |= moved
        return state


def _judge(patterns: list[bytes]):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(patterns)
        for batch in batches:
            found = [automaton.first_match(data, bounds) for _, _, data, bounds in text_chunks(batch.column("canonical"))]
            matches = pa.array(np.concatenate(found) if found else [], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], matches], [*batch.schema.names[:-1], "match"])

    return each


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    unwanted: Sequence[str] = UNWANTED,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    The host is what stands between the first `://` and the next `/`, `?`, `#` or
    the end, in lower case (A to Z); the path goes on from there to `?`, `#` or the
    end. Without `://`, and for null, both are empty.

    Of the rules that fit, the one with the longest place decides; of equally long
    ones, the first in the list. A URL that no rule fits is blocked if it matches a
    pattern of `unwanted`, and allowed otherwise; its `rule` is null. A pattern is
    meant for the host, with a dot before it, and goes on with the whole path if it
    has a slash: `*.shop.*` or `*.example.com/cart/*`. In it, `*` stands for any text.

    One row comes back for each row, ids null or repeated included. Other columns
    are ignored. The rules are sent to all workers.
    """
    ranked = sorted(rules, key=lambda r: -len(r.place))
    patterns = [r.pattern() for r in ranked] + [_pattern(p) for p in unwanted]
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.select(
        F.col(f"`{id_col}`").alias("id"),
        F.translate(F.regexp_extract(url, shape, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, shape, 2).alias("path"),
    )
    canonical = F.concat(F.lit(b"."), F.col("host").cast("binary"), F.lit(_END_OF_HOST), F.col("path").cast("binary"))
    schema = f"id {pages.schema[id_col].dataType.simpleString()}, host string, path string, match int"
    judged = parts.withColumn("canonical", canonical).mapInArrow(_judge(patterns), schema)
    by_rule = F.col("match").between(0, len(ranked) - 1)
    places, verdicts = (F.array(*[F.lit(getattr(r, part)) for r in ranked]).cast("array<string>") for part in ("place", "verdict"))
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.when(by_rule, F.get(places, F.col("match"))).alias("rule"),
        F.when(by_rule, F.get(verdicts, F.col("match"))).when(F.col("match") >= 0, "block").otherwise("allow").alias("verdict"),
    )
