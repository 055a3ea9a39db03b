"""Dataset manifest: compared with a tree that plain Python builds over all rows. Texts are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tiffin.llm.manifest import dataset_manifest, exchange, leaf_digest


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node its siblings before and after on every level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)
                for leaf in below[i]:
                    paths[leaf].append(sides)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(nodes[i] for i in run) for run in runs]
    return nodes[0], paths


def leaf(row) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def expected(rows: list[tuple]) -> dict:
    """Leaf to subroot, root and proof; columns are id, source, text."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = [leaf(r) for r in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees[name] = leaves, *climb(leaves)
    root, above = climb([trees[name][1] for name in names])
    return {
        (lf, subroot, root, tuple(path + above[n]))
        for n, (leaves, subroot, paths) in enumerate(trees[name] for name in names)
        for lf, path in zip(leaves, paths, strict=True)
    }


def result(df) -> set:
    return {(r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in df.collect()}


def test_equals_a_tree_over_all_rows(spark):
    rng = random.Random(3)
    sources = ["big"] * 16 + [None, "", "é", "z", "Z", "a:b"]
    rows = [(i, rng.choice(sources), f"text {i} \n") for i in range(6000)]
    rows += [(7, "big", None), (7, "big", "again"), (None, None, "x" * 100_000), (None, "z", None), (1, "alone", "1")]
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumns({"leaf": F.lit(1), "path": F.lit(2), "tree": F.lit(3)})
    got = dataset_manifest(docs.repartition(5), ["id", "source", "text"], "source", "id")
    assert result(got) == expected(rows)
    assert got.columns == ["id", "leaf", "subroot", "root", "proof"]


def test_many_groups_and_sizes_at_the_edges(spark):
    sizes = [1, 2, 15, 16, 17, 255, 256, 257, 272, 273, *[1] * 10]
    rows = [(i, f"s{n:02}", None) for n, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    assert result(dataset_manifest(docs, ["id", "source", "text"], "source", "id")) == expected(rows)


def test_exchange_reaches_nodes_of_uneven_trees(spark):
    totals = [1, 16, 17, 40, 256, 257, 300, 513]
    rows = [(t, n, total, digest([f"{t} {n}"])) for t, total in enumerate(totals) for n in range(total)]
    nodes = spark.createDataFrame(rows, "tree int, number long, total long, digest string")
    got = {(r.tree, r.number): (r.digest, [tuple(s) for s in r.path]) for r in exchange(nodes, 3).collect()}
    assert len(got) == len(rows)
    for t, total in enumerate(totals):
        root, paths = climb([digest([f"{t} {n}"]) for n in range(total)])
        assert all(got[t, n] == (root, paths[n]) for n in range(total))


def test_a_changed_copy_is_not_verified(spark):
    rows = [(i, "a" if i % 3 else None, "Same" if i % 2 else "same", "same") for i in range(700)]
    rows.append((None, "a", None, None))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copy string")
    copy = leaf_digest(F.col("doc_id"), F.col("copy"))
    got = dataset_manifest(docs, ["doc_id", "text"], received=copy).collect()
    assert {r.doc_id: r.verified for r in got} == {r[0]: r[2] == r[3] for r in rows}
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_and_missing_rows(spark):
    same = [(1, "a", "x")] * 40
    docs = spark.createDataFrame(same, "id long, source string, text string")
    out = dataset_manifest(docs, ["id", "source", "text"], "source", "id")
    assert result(out) == expected(same) and out.count() == 40
    assert dataset_manifest(docs.limit(0), ["id", "source", "text"], "source", "id").collect() == []
