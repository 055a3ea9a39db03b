"""Repeated text against a brute-force count of every window. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tiffin.llm.repeated_text import remove_repeated_text


def brute_force(texts: list[str | None], length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans, start = [], None
        for i, g in enumerate(gone):
            if g and start is None:
                start = i
            elif not g and start is not None:
                spans.append((start, i))
                start = None
        out.append((spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, texts, length, **more):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in remove_repeated_text(docs, length=length, **more).collect()}
    assert len(got) == len(texts)
    for i, (spans, kept) in enumerate(brute_force(texts, length)):
        assert [(s.start, s.end) for s in got[i].removed] == spans, i
        assert bytes(got[i].kept) == kept
        assert got[i].n_bytes == len((texts[i] or "").encode())


@pytest.mark.parametrize("length", [40, 60])
def test_random_texts_with_shared_passages(spark, length):
    rng = random.Random(length)
    passage = ["".join(rng.choices("ab é", k=rng.randint(20, 150))) for _ in range(12)]
    texts = ["".join(rng.choice(passage)[rng.randint(0, 9) :] + rng.choice("xyz") * rng.randint(0, 3) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    check(spark, [*texts, None, "", "a" * 500, "ab" * 200, "q" * (length + 1), "r" * length], length)


def test_crowded_marks_give_the_same_result(spark):
    rng = random.Random(3)
    passage = ["".join(rng.choices("ab ", k=rng.randint(40, 150))) for _ in range(5)]
    texts = ["".join(rng.choice(passage) + rng.choice("xyz") for _ in range(6)) for _ in range(40)]
    check(spark, texts, 50, crowd=3)


def test_copies_and_texts_of_production_length(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    base = [" ".join(word() for _ in range(120)) for _ in range(6)]
    edited = []
    for _ in range(60):
        words = rng.choice(base).split()
        words[rng.randrange(len(words))] = word()
        edited.append(" ".join(words))
    check(spark, base + base[:2] * 5 + edited + [" ".join(base) * 3], 200)


def test_null_and_repeated_ids(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(None, text), (None, text), (7, text[:250]), (7, "short"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in remove_repeated_text(docs).collect())
    assert got == [(0, 0, 0), (0, 300, 0), (0, 300, 0), (7, 5, 5), (7, 250, 0)]


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).collect() == []
