"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence fills as many whole ones as it can; what is
left, and every shorter document, is a remainder. Remainders are dealt to
groups at random and packed first-fit decreasing within each group: largest
first, each into the first sequence with room, found by walking a tournament
tree over the free space of all sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage import snapshot

_SPLIT = re.compile(r"(?<=\S)(?= \S)")
_DOUBLE_SPACE = re.compile(r" \s|\s ")
_WORDS_HELD = 400_000
_GROUP_BYTES = 32 << 20


class Encoder:
    """Byte-level BPE of a tokenizer file, with the encoding of each word kept for reuse.

    The vocabulary's split rule never joins text across a space that stands
    between two other characters, so words are encoded apart. Texts that hold
    one of the file's special tokens go through the tokenizer as a whole.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        added = self._whole.get_added_tokens_decoder().values()
        self._special = [t.content for t in added]
        letter = _letters_of_bytes()
        ranks = {
            bytes(letter[c] for c in word): number
            for word, number in self._whole.get_vocab(with_added_tokens=False).items()
            if word not in self._special
        }
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self._words = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._held: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        held = self._held
        if len(held) > _WORDS_HELD:
            held.clear()
        if _DOUBLE_SPACE.search(text):
            words = _SPLIT.split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + w for w in rest]]
        try:
            return b"".join([held[w] for w in words])
        except KeyError:
            for w in words:
                if w not in held:
                    held[w] = np.array(self._words.encode_ordinary(w), "<u4").tobytes()
            return b"".join([held[w] for w in words])


def _letters_of_bytes() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; larger items first, equal ones in the given order."""
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # each parent holds the most room below it
    used = [0] * leaves
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        at = node - leaves
        bins[item], offsets[item] = at, used[at]
        used[at] += size
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _pieces_of(path: str, end_id: int, capacity: int, with_ids: bool):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        last = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                out: dict[str, list] = {k: [] for k in ("row", "start", "length", "crc", "tokens", "ids")}
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.encode(text) + last if text else last
                    tokens = len(ids) // 4
                    for start in range(0, tokens, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        values = row, start, len(piece) // 4, zlib.crc32(piece), tokens, piece if with_ids else None
                        for name, value in zip(out, values, strict=True):
                            out[name].append(value)
                columns = [part.column("id").take(pa.array(out["row"], pa.int64()))]
                columns += [pa.array(out[k], pa.int64()) for k in ("start", "length", "crc", "tokens")]
                columns.append(pa.array(out["ids"], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "crc", "tokens", "ids"])

    return each


def _packed_by(capacity: int):
    def each(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "start", "crc"], ascending=[False, True, True, True])
        group["bin"], group["offset"] = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group

    return each


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    groups: int | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Place every token of every document in a sequence of at most `capacity` tokens.

    `tokenizer` is the path of a byte-level BPE file that every worker can
    read, by default byte_bpe_50k.json in the folder TOKENIZER_DIR. Each
    document ends with `end_id`; a null or empty text is that token alone.

    Returns one row per piece: the id, `start` and `length` in the document's
    tokens, `doc_tokens`, `sequence_id`, `offset` in the sequence, `ids_crc32`,
    and with `with_ids` the piece's `ids` (little-endian unsigned 32-bit). A
    sequence is filled without gaps. Rows with null or repeated ids are packed
    like any other. `groups` is the number of random groups, by default one for
    every 32 MB of text. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = f"id {docs.schema[id_col].dataType.simpleString()}, start bigint, length bigint, crc bigint, tokens bigint, ids binary"
    if groups is None:
        size = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 50)).first()[0] or 0
        groups = 1 + size // _GROUP_BYTES
    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _pieces_of(path, end_id, capacity, with_ids),
        parts,
    )
    # Only sizes and places are packed; token ids stay in storage and join their places at the end.
    stored = snapshot(pieces.withColumn("piece", F.monotonically_increasing_id())) if with_ids else None
    pieces = stored.drop("ids") if with_ids else pieces.withColumn("piece", F.lit(0).cast("long")).drop("ids")
    # Rows with equal ids still spread: their contents and places take part in the draw.
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "crc"), F.lit(groups)).cast("int"))
    slim = parts.replace("ids binary", "piece bigint, `group` int, bin bigint, offset bigint")
    packed = pieces.groupBy("group").applyInPandas(_packed_by(capacity), slim)
    if with_ids:
        packed = packed.join(stored.select("piece", "ids"), "piece")
    return packed.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        F.col("crc").alias("ids_crc32"),
        F.col("tokens").alias("doc_tokens"),
        (F.col("bin") * groups + F.col("group")).alias("sequence_id"),
        "offset",
        *(["ids"] if with_ids else []),
    )
