"""The tree of shared beginnings of conversations, built from its deepest leaves upwards.

A node is a distinct sequence of first turns; the root has none.  Equal
conversations are merged first.  Then the tree is peeled: the nodes of the
deepest level are complete, so each loses its last turn and meets, one level up,
its siblings and the conversations that end there.  One grouping a level finds
the nodes and adds up their members, children, leaves and repeated characters.

Deep levels usually hold a few long conversations that share nothing.  There
several turns are stripped at once: what is alone under a beginning forms a plain
chain down to it, and only the rest is cut again, at half the depth.

A beginning is known by the XOR of the hashes of its turns, each hashed with its
place, so one window function gives the 128-bit keys of all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.graphs import written

#: Levels up to this depth are peeled one by one.
CROWDED = 8
_NODE = ["depth", "h1", "h2"]
_SUMS = ["path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its depth and its ``path``: for each beginning (h1, h2, chars), the root's left out."""
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
        F.length("text").cast("long").alias("chars"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = told.withColumn("at", F.row_number().over(ordered)).select(
        "conv_id", "at", *[F.bit_xor(F.xxhash64("at", h)).over(so_far).alias(k) for h, k in (("a", "h1"), ("b", "h2"))],
        F.sum("chars").over(so_far).alias("chars"))
    paths = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "h1", "h2", "chars"))).alias("p")).select(
        "conv_id", F.size("p").alias("depth"), F.expr("transform(p, x -> struct(x.h1, x.h2, x.chars))").alias("path"))
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), F.expr(
        "cast(array() AS array<struct<h1: bigint, h2: bigint, chars: bigint>>)").alias("path")))


def _at(depth: int | str, field: str) -> str:
    """A field of the beginning of ``depth`` turns on column ``path``."""
    return f"if({depth} < 1, 0L, path[greatest({depth}, 1) - 1].{field})"


def _keys(depth: int | str) -> list[str]:
    return [f"{_at(depth, 'h1')} AS h1", f"{_at(depth, 'h2')} AS h2"]


def _stripped(nodes: DataFrame) -> DataFrame:
    """Nodes without their last turn: each is one child where it arrives."""
    return nodes.selectExpr("depth - 1 AS depth", "slice(path, 1, depth - 1) AS path", "conv_id", "n_convs",
                            "1L AS n_children", "n_leaves", "saved_chars")


def _level(items: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level, from all that ends or arrives there."""
    own = f"{_at(depth, 'chars')} - {_at(depth - 1, 'chars')}"
    return items.selectExpr(*_keys(depth), *_SUMS).groupBy("h1", "h2").agg(
        F.first("path").alias("path"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]).selectExpr(
        f"{depth} AS depth", "h1", "h2", "path", "conv_id", "n_convs", "n_children", "greatest(n_leaves, 1L) AS n_leaves",
        f"saved_chars + (n_convs - 1) * ({own}) AS saved_chars")


def _chains(items: DataFrame, low: int) -> DataFrame:
    """All nodes from each item's depth down to ``low``, where nothing else joins it."""
    steps = items.selectExpr("depth AS top", "*", f"explode(sequence(depth, {low})) AS d")
    own = f"{_at('top', 'chars')} - {_at('d - 1', 'chars')}"
    return steps.selectExpr(
        "d AS depth", *_keys("d"), "slice(path, 1, d) AS path", "conv_id", "n_convs", "if(d = top, n_children, 1L) AS n_children",
        "greatest(n_leaves, 1L) AS n_leaves", f"saved_chars + (n_convs - 1) * ({own}) AS saved_chars")


def _peel(items: DataFrame, high: int, low: int) -> list[DataFrame]:
    """The nodes of the levels ``high`` to ``low``; those of ``low`` are the last frame, or the last two."""
    if high == low or high <= CROWDED:
        found = []
        for depth in range(high, low - 1, -1):
            here = items.where(F.col("depth") == depth)
            found.append(written(_level(here.unionByName(_stripped(found[-1])) if found else here, depth), "trie"))
        return found
    keyed = items.selectExpr("*", f"{_at(low, 'h1')} AS k1", f"{_at(low, 'h2')} AS k2")
    alone = keyed.groupBy("k1", "k2").agg(F.count("*").alias("n")).where("n = 1").drop("n")
    chains = written(_chains(keyed.join(alone, ["k1", "k2"], "left_semi").drop("k1", "k2"), low), "trie")
    crowd = written(keyed.join(alone, ["k1", "k2"], "left_anti").drop("k1", "k2"), "trie")
    deepest = crowd.agg(F.max("depth")).first()[0]
    if deepest is None:
        return [chains]
    middle = (deepest + low + 1) // 2
    upper = _peel(crowd.where(F.col("depth") >= middle), deepest, middle)
    if middle == low:
        return [*upper, chains]
    arrived = _reached(upper, middle)
    lower = _peel(written(crowd.where(F.col("depth") < middle).unionByName(_stripped(arrived)), "trie"), middle - 1, low)
    return [*upper, chains, *lower]


def _reached(frames: list[DataFrame], depth: int) -> DataFrame:
    """The nodes of one level out of several frames."""
    nodes = frames[0]
    for frame in frames[1:]:
        nodes = nodes.unionByName(frame)
    return nodes.where(F.col("depth") == depth)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by ``turn``, null first, equal ones by their
    content; a null role or text is empty; turns without a conv_id belong to no
    conversation.  ``conversations`` (``conv_id``) adds those without turns.

    Nodes are identified by depth, h1 and h2 and have conv_id (the smallest
    member), parent_conv_id (the parent's; null for the root), n_convs, n_children,
    n_leaves and saved_chars: over the node and all below it, the characters of
    the last turn times the members but one.  The second frame has conv_id,
    depth, h1 and h2.  No conversations give no nodes, not even a root.  A task
    holds the hashes of one conversation's turns at a time, not their texts.
    """
    paths = written(beginnings(turns, conversations), "trie")
    ends = paths.selectExpr("conv_id", "depth", *_keys("depth"))
    distinct = written(paths.selectExpr("depth", *_keys("depth"), "path", "conv_id").groupBy(*_NODE).agg(
        F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .selectExpr("depth", "path", "conv_id", "n_convs", "0L AS n_children", "0L AS n_leaves", "0L AS saved_chars"), "trie")
    deepest = distinct.agg(F.max("depth")).first()[0] or 0
    items, found = distinct, []
    if deepest > CROWDED:
        found = _peel(distinct.where(F.col("depth") > CROWDED), deepest, CROWDED + 1)
        items = distinct.where(F.col("depth") <= CROWDED).unionByName(_stripped(_reached(found, CROWDED + 1)))
        deepest = CROWDED
    found += _peel(items, deepest, 0)
    nodes = found[0]
    for frame in found[1:]:
        nodes = nodes.unionByName(frame)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = nodes.selectExpr("*", f"{_at('depth - 1', 'h1')} AS p1", f"{_at('depth - 1', 'h2')} AS p2")
    return children.join(parents, ["depth", "p1", "p2"], "left").select(
        *_NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None

    def done(rows):
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, t) for c, t in zip(zip(*(r[0] for r in rows)), (pa.int32(), pa.int64(), pa.int64()))),
             pa.array([r[1] for r in rows], pa.string())], names=[*_NODE, "ends_sha256"])

    for batch in batches:
        complete = []
        for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
            if node != last:
                if digest is not None:
                    complete.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if complete:
            yield done(complete)
    if digest is not None:
        yield done([(last, digest.hexdigest())])


def end_digests(ends: DataFrame, per_row: int = 10_000) -> DataFrame:
    """Per node the SHA-256 digest of the ids of the conversations that end there.

    The ids are whole numbers, in ascending order, joined by commas.  They are
    packed in stretches first, so that a node where very many conversations end
    is read in few rows, and never held as a whole.
    """
    packed = (ends.groupBy(*_NODE, F.floor(F.col("conv_id") / per_row).alias("stretch"))
              .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))
    return packed.repartition(*_NODE).sortWithinPartitions(*_NODE, "stretch").mapInArrow(
        _digests, "depth int, h1 bigint, h2 bigint, ends_sha256 string")
