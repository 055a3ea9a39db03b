"""Packing: exact coverage of the tokenizer's own ids. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tiffin.llm.packing import Encoder, first_fit_decreasing, pack_documents


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer():
    rng = random.Random(2)
    parts = ["word", "It's", " ", "  ", "\n", "\t ", "\r\n", "12", "é", "ß,", "don't", "'", "...", " ", "\u0085", "\x1c", "中文", "🙂", "<|endoftext|>", "<|", "\0"]
    plain, encoder = Tokenizer.from_file(path()), Encoder(path())
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_first_fit_decreasing_equals_a_linear_scan():
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(1, 100, rng.integers(1, 60))
        bins, offsets = first_fit_decreasing(sizes, 100)
        used: list[int] = []
        for item in np.argsort(-sizes, kind="stable"):
            at = next((i for i, u in enumerate(used) if u + sizes[item] <= 100), len(used))
            if at == len(used):
                used.append(0)
            assert (bins[item], offsets[item]) == (at, used[at])
            used[at] += sizes[item]


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "few", "words", "12"], k=rng.randint(0, 300))) for _ in range(80)]
    texts += [None, "", "long " * 2000, "same", "same"]
    rows = [(i if i % 9 else None, t, 1, 2) for i, t in enumerate(texts)] + [(5, "another with its id", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` int, start int")
    out = pack_documents(docs, capacity=256, groups=3).toPandas()
    plain = Tokenizer.from_file(path())
    want = sorted(str(plain.encode(t or "", add_special_tokens=False).ids + [1]) for _, t, *_ in rows)
    assert (out["ids"].map(zlib.crc32) == out["ids_crc32"]).all()
    assert out["length"].sum() == sum(len(eval(w)) for w in want)
    alone = out[out["length"] == out["doc_tokens"]]
    assert set(map(lambda b: str(np.frombuffer(b, "<u4").tolist()), alone["ids"])) <= set(want)
    long = out[out["doc_tokens"] == len(plain.encode("long " * 2000, add_special_tokens=False).ids) + 1].sort_values("start")
    assert np.frombuffer(b"".join(long["ids"]), "<u4").tolist() == plain.encode("long " * 2000, add_special_tokens=False).ids + [1]
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
