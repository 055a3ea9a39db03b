"""Toxicity: edit distance by brute force, and accuracy on held-out texts. All texts are made up."""

from __future__ import annotations

import random

from tiffin.llm.toxicity import INSULTS, Lexicon, Model, learn, with_toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelled_terms_equal_brute_force():
    rng = random.Random(3)
    lexicon = Lexicon(INSULTS, ("vorp",))
    for _ in range(5000):
        word = list(rng.choice(INSULTS))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "i", "x"])
        word = "".join(word) or "a"
        near = any(distance(word, t) <= 1 for t in INSULTS if len(t) >= 5)
        assert lexicon.find(word) == (2 if word in INSULTS else int(near)), word
    assert lexicon.find("vorpex") == 2


def test_misspelled_stems_equal_brute_force():
    rng = random.Random(8)
    stems = ("vorp", "zugri", "blarnok", "quesfi")
    lexicon = Lexicon((), stems)
    for _ in range(3000):
        word = list(rng.choice(stems) + rng.choice(["", "er", "antes"]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "i", "x"])
        word = "".join(word) or "a"
        near = any(distance(word[:n], s) <= 1 for s in stems if len(s) >= 5 for n in range(len(word) + 1))
        assert lexicon.find(word) == (2 if word.startswith(stems) else int(near)), word


def test_quotation_counts_apart():
    model = Model(Lexicon(INSULTS))
    assert model.features("you are an idiot")[1] > 0 == model.features("you are an idiot")[2]
    assert model.features('he read "an idiot" aloud')[1] == 0 < model.features('he read "an idiot" aloud')[2]


def test_learns_terms_and_holds_on_new_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeo", k=rng.randint(2, 7)))
    rows = []
    for i in range(600):
        words, toxic = [word() for _ in range(40)], int(i % 6 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(40)] = "zugri" + word()  # an unknown insult with many endings
        rows.append((i, " ".join(words), toxic, "x"))
    docs = spark.createDataFrame(rows + [(1000, None, 0, "x"), (1001, "", 0, "x"), (None, "x " * 50_000, 0, "x")], "doc_id long, text string, toxic int, score string")
    labels = docs.select("doc_id", "toxic").where("doc_id < 400").union(spark.createDataFrame([(5, None), (None, 1), (99999, 1)], "doc_id long, toxic int"))
    out = with_toxicity(docs, learn(docs.drop("toxic"), labels)).collect()
    assert len(out) == 603
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in out)


def test_learns_long_terms_and_any_number(spark):
    # Made-up words: toxic texts share 1,200 terms, clean ones only the first 14 letters of one.
    rng = random.Random(9)
    terms = ["".join(rng.choices("bdfgklmnprstvz", k=8)) for _ in range(1200)]
    long = "unbelievableness"
    rows = [(i, " ".join([*terms, long]), 1) for i in range(5)] + [(i, long[:14] + "er and kind words", 0) for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn(docs.drop("toxic"), docs.select("doc_id", "toxic")).lexicon
    assert all(lexicon.find(t) == 2 for t in [*terms, long])
    assert lexicon.find(long[:14] + "er") < 2


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "you stupid idiot, you moron"), (2, "a kind word")], "doc_id long, text string")
    model = learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity >= 0.5 for r in with_toxicity(docs, model).orderBy("doc_id").collect()] == [True, False]
    assert with_toxicity(docs.limit(0), model).collect() == []
