"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows become leaves, ordered by id within their group. Sixteen neighbours at a
time are hashed into their parent until one digest is left, the group's subroot;
the subroots are hashed in the same way into the root.

The tree is built from blocks of 256 neighbouring leaves. Each block hashes its
own two levels. Above them, blocks exchange digests in a butterfly: in every
round, the sixteen subtrees below one parent form sets of one block from each, and
the blocks of a set swap the digests of their subtrees. Each of them then hashes
the parent itself. So after the last round every block knows the root and all
siblings on the way to it, and nothing has to be handed down again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.storage import snapshot

FANOUT = 16
BLOCK = FANOUT**2

_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read alike; null is a dash."""
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def _joined(digests: str) -> str:
    return f"sha2(array_join({digests}, ''), 256)"


def _siblings(run: str, place: str) -> str:
    """SQL for the digests before and after a place of a run."""
    return (
        f"named_struct('before', array_join(slice({run}, 1, {place}), ''),"
        f" 'after', array_join(slice({run}, {place} + 2, {FANOUT}), ''))"
    )


def _runs(digests: str) -> str:
    return f"transform(sequence(0, (size({digests}) - 1) div {FANOUT}), r -> slice({digests}, r * {FANOUT} + 1, {FANOUT}))"


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with a name for a value that is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _rounds(nodes: int) -> int:
    """Levels of a tree above so many nodes."""
    levels = 0
    while FANOUT**levels < nodes:
        levels += 1
    return levels


def exchange(nodes: DataFrame, rounds: int) -> DataFrame:
    """Give every node of every tree the root and its own proof.

    `nodes` has `tree`, `number` (0, 1, ... within the tree), `total` (nodes of the
    tree) and `digest`. The result has `digest`, now the root's, and `path`: per
    level the siblings' digests before and after. Trees of any size may be mixed;
    `rounds` must suffice for the largest.

    A subtree at the end of a tree can have fewer nodes than its siblings. They
    then send its digest to several sets each, so that no set lacks it.
    """
    nodes = nodes.select("tree", "number", "total", "digest", F.expr(f"cast(array() as {_PATH})").alias("path"))
    for level in range(rounds):
        span = FANOUT**level
        place = f"int((number div {span}) % {FANOUT})"
        members = f"least({span}, total - (number div {span}) * {span})"
        sets = f"if({place} = 0, array(number % {span}), sequence(number % {span}, {span - 1}L, {members}))"
        sent = nodes.select("*", F.explode(F.expr(sets)).alias("to"))
        one_set = Window.partitionBy("tree", F.expr(f"number div {span * FANOUT}"), "to")
        met = sent.select(
            "tree", "number", "total", "digest", F.expr(f"if(to = number % {span}, path, null)").alias("path"),
            F.collect_list(F.struct(F.expr(place).alias("place"), "digest")).over(one_set).alias("met"),
        )
        run = "transform(array_sort(met), m -> m.digest)"
        nodes = met.where("path is not null").select(
            "tree", "number", "total",
            F.expr(f"if(total > {span}, {_joined(run)}, digest)").alias("digest"),
            F.expr(f"if(total > {span}, array_append(path, {_siblings(run, place)}), path)").alias("path"),
        )
    return nodes


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows sorted across the cluster and stored, with `part` and their place `at` in it."""
    # Rows that tie in everything else may be split between partitions, too.
    keys = [*(F.col(c).asc_nulls_first() for c in order), F.rand(11)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys[:-1])
    stored = snapshot(ranged.withColumn("at", F.monotonically_increasing_id()))
    return stored.withColumn("part", F.shiftright("at", 33))


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_col: str = "source",
    id_col: str = "doc_id",
    received: Column | None = None,
) -> DataFrame:
    """A leaf, subroot, root and proof for every row.

    A leaf is the digest of `columns`, in this order. `proof` lists, from the
    leaf up to the root, the digests before and after it on each level; `fold`
    turns a leaf and its proof into the root. All digests are SHA-256 in
    lowercase hex. Groups and ids are ordered with null first, text by its bytes;
    rows that share an id are ordered by leaf.

    `received` may give the `leaf_digest` of a copy of the row to be checked: the
    result then has `folded_root`, which follows from that copy, and `verified`,
    whether it is the root.

    Any value may be null, and repeated rows are leaves of their own. An empty
    table gives no rows. Columns not named take no part.
    """
    checked = received is not None
    leaf = leaf_digest(*(F.col(f"`{c}`") for c in columns))
    leaves = docs.select(
        F.col(f"`{group_col}`").alias("source"),
        F.col(f"`{id_col}`").alias("id"),
        leaf.alias("leaf"),
        (received if checked else F.lit(None).cast("string")).alias("received"),
    ).withColumn("received", F.expr("nullif(received, leaf)"))
    leaves = _placed(leaves, ["source", "id", "leaf"])

    # Where each source begins in each part: about one row per part and source.
    parts = leaves.groupBy("source", "part").agg(F.count("leaf").alias("n"), F.min("at").alias("begin"))
    of_source = Window.partitionBy("source")
    parts = snapshot(
        parts.withColumns({"before": F.sum("n").over(of_source.orderBy("part")) - F.col("n"), "total": F.sum("n").over(of_source)})
    )
    sources = _placed(parts.select("source", "total").distinct(), ["source"])
    starts = sources.groupBy("part").agg(F.count("at").alias("n"), F.min("at").alias("begin"))
    starts = starts.withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    sources = snapshot(sources.join(starts, "part").select("source", "total", F.expr("before + at - begin").alias("tree")))
    most, trees = sources.agg(F.coalesce(F.max("total"), F.lit(0)), F.count("tree")).first()

    places = parts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source")).select("p.*", "tree")
    numbered = leaves.alias("l").join(places.alias("p"), F.expr("l.source <=> p.source and l.part = p.part"))
    numbered = numbered.select("tree", "p.total", F.expr("before + at - begin").alias("number"), "id", "leaf", "received")
    blocks = numbered.groupBy("tree", "total", F.expr(f"number div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("number", "id", "leaf", "received"))).alias("leaves")
    )
    top = f"case when total = 1 then low[0][0] when total <= {FANOUT} then {_joined('low[0]')} else {_joined('high[0]')} end"
    hashed = _let("high", _runs("digests"), f"struct(low, high, {top} as digest)")
    hashed = _let("digests", f"transform(low, r -> {_joined('r')})", hashed)
    hashed = _let("leaf", "transform(leaves, x -> x.leaf)", _let("low", _runs("leaf"), hashed))
    blocks = snapshot(blocks.select("*", F.expr(hashed).alias("h")).select("tree", "total", "block", "leaves", "h.*"))

    nodes = blocks.select(
        "tree", F.col("block").alias("number"), F.expr(f"(total - 1) div {BLOCK} + 1").alias("total"), "digest"
    )
    lower = snapshot(exchange(nodes, _rounds(-(-most // BLOCK))))
    subroots = lower.where("number = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("number"), F.lit(trees).alias("total"), "digest"
    )
    upper = exchange(subroots, _rounds(trees)).select(
        F.col("number").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("above")
    )
    upper = lower.join(upper, "tree").select(
        "tree", F.col("number").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("path", "above").alias("above")
    )

    within = f"""filter(array(
        if(total > 1, {_siblings(f'low[i div {FANOUT}]', f'i % {FANOUT}')}, null),
        if(total > {FANOUT}, {_siblings('high[0]', f'i div {FANOUT}')}, null)), s -> s is not null)"""
    proven = f"inline(transform(leaves, (x, i) -> struct(x.id, x.leaf, x.received, concat({within}, above) as proof)))"
    rows = blocks.join(upper, ["tree", "block"]).selectExpr("subroot", "root", proven)
    out = rows.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "received")
    if not checked:
        return out.drop("received")
    out = out.withColumn("folded_root", fold(F.coalesce("received", "leaf"), F.col("proof"))).drop("received")
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
