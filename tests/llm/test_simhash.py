"""Near duplicates against all pairs of fingerprints. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tiffin.llm import simhash
from tiffin.llm.components import smallest_reachable
from tiffin.llm.simhash import _position_sets, keep_one_of_each, near_duplicates


def plain_fingerprint(text: str | None, n: int) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    grams = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and root[j] < root[i]:
                    root[i] = root[j]
                    changed = True
    return root


def test_every_pair_of_close_fingerprints_shares_a_posting():
    for shared in range(1, 9):
        from itertools import combinations

        sets = _position_sets(shared)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), shared))


@pytest.mark.parametrize("bits", [0, 3, 5])
def test_groups_of_edited_copies(spark, bits, monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 16)
    rng = random.Random(bits)
    base = [[rng.choice("ABcdefgé") * rng.randint(1, 5) for _ in range(120)] for _ in range(4)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "One two", "ONE  two", "x" * 5000, "  a"]
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new" + str(rng.randint(0, 9))
        texts.append(rng.choice([" ", "\n"]).join(words))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in zip(ids, texts)], "doc_id long, text string, id int, print int")
    got = near_duplicates(docs, max_bits=bits).collect()
    prints = {i: plain_fingerprint(t, 3) for i, t in zip(ids, texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, bits)
    kept = {r.doc_id for r in keep_one_of_each(docs, max_bits=bits).collect()}
    assert kept == set(plain_groups(prints, bits).values())


def test_null_repeated_and_missing_rows(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).collect() == []
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "only with null ids")]
    got = near_duplicates(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up rows: ids are missing or repeated, within groups and across them.
    rows = [(None, "a b c d", 1), (3, "a b c d", 2), (3, "a b c d", 3), (None, "only with null ids", 4), (None, "only with null ids", 5)]
    rows += [(None, "Only with null ids", 6), (3, "some other words here", 7), (4, "Some other words here", 8), (5, None, 9), (5, "", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(3)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0), (r.text or "").lower()) for r in kept.collect())
    assert got == [(0, "only with null ids"), (3, "a b c d"), (3, "some other words here"), (5, "")]
    assert keep_one_of_each(docs.limit(0)).collect() == []


def test_long_chains_are_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id * 7 % 1000003 as a", "(id + 1) * 7 % 1000003 as b")
    got = smallest_reachable(chain.repartition(5)).collect()
    assert {(r.node, r.root) for r in got} == {(7 * i, 7) for i in range(2, 301)}
