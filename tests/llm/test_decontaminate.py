"""Benchmark overlaps against laying every pair of texts side by side. All texts are made up."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np

from tiffin.llm.decontaminate import MASKS, SHORT_MASKS, Benchmark, find_overlaps, longest_overlap, without_overlaps


def test_longest_overlap_equals_trying_every_stretch():
    rng = np.random.default_rng(3)
    for _ in range(300):
        equal = rng.random(rng.integers(1, 25)) < 0.7
        start, end = longest_overlap(equal, 0.8)
        best = max((j - i for i in range(len(equal)) for j in range(i + 1, len(equal) + 1) if equal[i:j].mean() >= 0.8 - 1e-9), default=0)
        assert end - start == best
        assert best == 0 or equal[start:end].mean() >= 0.8 - 1e-6


def test_some_mask_fits_between_any_allowed_changes():
    for size in range(5, 10):
        for changed in range(size):
            assert any(mask[changed] == "0" for mask in (m[:size] for m in SHORT_MASKS))
    # 26 words and more have a half of at least 13 words with no larger share of changes.
    for size in range(10, 26):
        changes = np.array([sum(1 << i for i in c) for c in itertools.combinations(range(size), size // 5)])
        hit = np.zeros(len(changes), bool)
        for mask in MASKS:
            for at in range(size - len(mask) + 1):
                hit |= changes & (int(mask[::-1], 2) << at) == 0
        assert hit.all(), size


def test_every_allowed_change_is_found():
    for size in (5, 9, 10, 13, 16):
        passage = [f"w{i}" for i in range(size)]
        texts = [[("x" if i in c else w) for i, w in enumerate(passage)] for c in itertools.combinations(range(size), size // 5)]
        block = Benchmark([" ".join(passage)], 5)
        ours = Benchmark([" ".join(t) for t in texts], 5)
        assert {row for row, *_ in block.overlaps(ours.words, ours.bounds, 0.8, 13)} == set(range(len(texts)))


def test_planted_passages(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghé", k=rng.randint(2, 8)))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(30)] + [prose(6), prose(3)]
    docs, want = [], set()
    for i in range(150):
        words = prose(rng.randint(0, 200))
        if i % 3:
            item = rng.randrange(31)
            passage = list(items[item])
            if len(passage) >= 15 and i % 2:
                passage[rng.randrange(len(passage))] = word()  # one word replaced
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in passage]
            want.add((i, item))
        docs.append((i, re.sub(" ", rng.choice([" ", "\n"]), " ".join(words)), "x", 0))
    docs += [(900, None, "x", 0), (901, "", "x", 0), (902, " ".join(items[31]), "x", 0), (None, " ".join(items[0]), "x", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item string, id int").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_overlaps(table, bench).collect()}
    assert got == want | {(None, 0), (902, 31)}
    clean = without_overlaps(table, bench)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {d for d, _ in want} - {None}


def test_short_passages_equal_looking_at_every_place(spark):
    rng = random.Random(6)
    prose = lambda n: [rng.choice("abcdef") for _ in range(n)]
    passages, texts = [prose(n) for n in (1, 2, 2, 3, 3, 4, 4, 4)], [prose(rng.randint(0, 40)) for _ in range(60)]
    want = {(d, p, at) for d, t in enumerate(texts) for p, q in enumerate(passages) for at in range(len(t)) if t[at : at + len(q)] == q}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_word) for r in find_overlaps(table, bench).collect()} == want
    assert without_overlaps(table, bench).count() == len(texts)


def test_punctuation_and_scripts_without_spaces(spark):
    passages = ["it's the dog's bone - that's all", "昨天下午我们在河边的老房子里喝茶聊天", "เมื่อวานนี้เราไปเดินเล่นที่ริมแม่น้ำ"]
    texts = ["so: “it’s the dog’s bone—that’s all”", "他说，昨天下午，我们在河边的老房子里喝茶聊天。然后回家", "และเมื่อวานนี้เราไปเดินเล่นที่ริมแม่น้ำกัน", "他们明年春天要去北方的城市学习音乐和历史"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_overlaps(table, bench).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [r.doc_id for r in without_overlaps(table, bench).collect()] == [3]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some words that are here " * 5)], "doc_id long, text string")
    assert find_overlaps(docs, bench).collect() == [] == find_overlaps(one, bench).collect()
    assert without_overlaps(one, bench).count() == 1


def test_repeated_words_take_little_time(spark):
    # Made-up texts of one word only.
    docs = spark.createDataFrame([(1, "so " * 5000)], "doc_id long, text string")
    passages = spark.createDataFrame([(1, "so " * 300)], "item_id long, text string")
    begun = time.monotonic()
    assert find_overlaps(docs, passages).count() > 0
    assert time.monotonic() - begun < 60
