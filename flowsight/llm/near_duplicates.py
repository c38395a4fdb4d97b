"""Near-duplicate texts: all pairs with a word-shingle Jaccard similarity above a threshold.

1. Texts with the same words are one node, however many copies there are.
2. MinHash values in bands group nodes into buckets; nodes that share a bucket
   belong to one pool (a connected component), found without listing pairs.
3. MinHash values of pairs are compared a few at a time.  With m of n values
   equal and a uniform prior, the similarity has a beta posterior; a pair goes
   once the posterior probability of reaching the threshold is below
   ``TOLERANCE``.
4. Texts that share boilerplate, but are not alike, chain up into huge pools.  A
   pool larger than one block is therefore split first: within each of its
   buckets, short signatures (one byte a value) are compared as above, and only
   nodes joined by surviving pairs stay in one pool.  No text is moved for that.
5. Pools are cut into blocks of bounded size, and every pair of blocks is one
   unit of work.  There pairs are pruned on fresh MinHash values, and the rest
   are compared exactly.
6. A unit returns per node how many documents it is linked to and one link that
   holds its class together, never the pairs, so a group of n near copies gives
   about n rows.

Words are lower-cased runs of ASCII digits, letters and non-ASCII characters.
A text of fewer than ``SHINGLE`` words has one shingle, all its words; a text
without words is similar to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import connected_components, merged, sorted_groups, without, written
from flowsight.llm.words import ALPHANUMERIC, Words, mix, slices, _power_table
from flowsight.session import table_path

SHINGLE, THRESHOLD = 5, 0.8
#: A pair at the threshold shares no band with a probability of 2 in a million.
BANDS, BAND_ROWS = 25, 4
TOLERANCE, STEP, VALUES = 1e-6, 16, 64
BLOCK_TEXTS, BLOCK_BYTES = 512, 8 << 20
#: Signatures compared with one another at a time, and nodes tried as the centre of a dense bucket.
BLOCK_SIGNATURES, CENTRES = 2048, 8

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS + VALUES, dtype=np.uint64) | np.uint64(1)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in order, and where each text's begin."""
    hashes = words.hashes()
    values, inside = words.grams(hashes, SHINGLE)
    values, owner = values[inside], words.text[:len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        whole = words.counts[short].astype(np.uint64)
        for j in range(SHINGLE - 1):
            longer = words.counts[short] > j
            whole[longer] = mix(whole[longer] + hashes[words.first[short[longer]] + j])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        values, owner = np.concatenate([values, whole])[order], owner[order]
    return values, np.searchsorted(owner, np.arange(len(words.counts) + 1))


def _minima(values: np.ndarray, first: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts without shingles must be left out."""
    return np.stack([np.minimum.reduceat(values * f, first) for f in factors], axis=1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit key of its word sequence, its buckets, and the last byte of its MinHash values."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), ALPHANUMERIC, lower=True)
            up, down = _power_table(len(words.starts) + 1)
            key = np.zeros((len(words.counts), 2), np.uint64)
            hashes = words.hashes()
            for side, h in enumerate((hashes, mix(hashes + np.uint64(1)))):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(h * up[:len(h)])])
                key[:, side] = mix((sums[words.first[1:]] - sums[words.first[:-1]]) * down[words.first[:-1]])
            values, first = _shingles(words)
            filled = np.flatnonzero(first[1:] > first[:-1])
            buckets = np.zeros((len(filled), BANDS), np.uint64)
            signatures = np.full(len(words.counts), None, object)
            if len(filled):
                minima = _minima(values, first[filled], _FACTORS[:BANDS * BAND_ROWS])
                signatures[filled] = [row.tobytes() for row in minima.astype(np.uint8)]
                for band in range(BANDS):
                    total = np.full(len(filled), band, np.uint64)
                    for column in minima[:, band * BAND_ROWS:(band + 1) * BAND_ROWS].T:
                        total = mix(total + column)
                    buckets[:, band] = total
            sizes = np.zeros(len(words.counts), np.int64)
            sizes[filled] = BANDS
            keys = pa.array([k.tobytes() if n else None for k, n in zip(key, sizes)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), keys,
                 pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                          pa.array(buckets.ravel().view(np.int64))), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "node", "buckets", "signature"])


@lru_cache
def fewest_matches(n: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The least number of equal values among ``n`` that keeps a pair.

    With a uniform prior the posterior after m matches is Beta(m + 1, n - m + 1),
    and P(similarity >= t) = P(Binomial(n + 1, t) <= m).
    """
    reached = 0.0
    for m in range(n + 1):
        reached += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        if reached >= tolerance:
            return m
    return n


def similar_pairs(values: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray,
                  same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs between texts ``left`` and ``right`` that reach the threshold."""
    sets = [np.unique(values[a:b]) for a, b in zip(first, first[1:])]
    minima = _minima(values, first[:-1], _FACTORS[BANDS * BAND_ROWS:])
    equal = np.zeros((len(left), len(right)), np.int16)
    for j in range(STEP):
        equal += minima[left, j][:, None] == minima[right, j]
    alive = equal >= fewest_matches(STEP)
    if same:
        alive &= left[:, None] < right
    x, y = np.nonzero(alive)
    matches, x, y = equal[x, y], left[x], right[y]
    for n in range(2 * STEP, VALUES + 1, STEP):
        matches = matches + (minima[x, n - STEP:n] == minima[y, n - STEP:n]).sum(axis=1)
        keep = matches >= fewest_matches(n)
        matches, x, y = matches[keep], x[keep], y[keep]
    found = np.zeros(len(x), bool)
    cuts = np.flatnonzero(np.diff(x, prepend=-1, append=-1))
    for begin, end in zip(cuts, cuts[1:]):
        own, others = sets[x[begin]], [sets[i] for i in y[begin:end]]
        sizes = np.array([len(o) for o in others])
        joined = np.concatenate(others)
        at = np.searchsorted(own, joined)
        at[at == len(own)] = 0
        shared = np.add.reduceat((own[at] == joined).astype(np.int64), np.cumsum(sizes) - sizes)
        found[begin:end] = shared >= THRESHOLD * (len(own) + sizes - shared) - 1e-9
    return x[found], y[found]


def _survivors(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``left`` and ``right`` that may reach the threshold, judged a few values at a time."""
    equal = np.zeros((len(left), len(right)), np.uint8)
    for j in range(STEP):
        equal += signatures[left, j][:, None] == signatures[right, j]
    x, y = np.nonzero(equal >= fewest_matches(STEP))
    matches, x, y = equal[x, y].astype(np.int16), left[x], right[y]
    for begin in range(STEP, signatures.shape[1], STEP):
        end = min(begin + STEP, signatures.shape[1])
        matches = matches + (signatures[x, begin:end] == signatures[y, begin:end]).sum(axis=1)
        keep = matches >= fewest_matches(end)
        matches, x, y = matches[keep], x[keep], y[keep]
    return x, y


def _classes(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the least node that the pairs (x, y) connect it to."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, x, root[y])
        np.minimum.at(root, y, root[x])
        root = root[root]
        if (root == before).all():
            return root


def joined_nodes(signatures: np.ndarray) -> np.ndarray:
    """For each signature the least one that surviving pairs connect it to.

    Pairs inside a class that is already connected need no comparison.  A few
    nodes tried as centres find the class of a bucket full of near copies, so
    that only the others are compared with all.
    """
    n = len(signatures)
    every = np.arange(n)
    x, y = _survivors(signatures, np.unique(np.linspace(0, n - 1, CENTRES).astype(np.int64)), every)
    root = _classes(x, y, n)
    others = np.flatnonzero(root != np.bincount(root).argmax())
    found = [(root, every)]
    for begin in range(0, len(others), STEP * STEP):
        x, y = _survivors(signatures, others[begin:begin + STEP * STEP], every)
        found.append((x, y))
    return _classes(*(np.concatenate(side) for side in zip(*found)), n)


def _join_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, or pair of blocks of a large one: every node with the least it is joined to."""
    def links() -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "unit"):
            nodes = group.column("node").combine_chunks()
            if len(nodes) > 1:
                raw = b"".join(group.column("signature").to_pylist())
                root = joined_nodes(np.frombuffer(raw, np.uint8).reshape(len(nodes), -1))
                linked = np.flatnonzero(root != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([nodes.take(linked), nodes.take(root[linked])], names=["a", "b"])
    return merged(links())


def _through_least(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes: each node ``a`` and all its ``b`` hang on the least of these.

    In a group of near copies every bucket has another least node, but all of
    these are few.  A node has at most one ``b`` for each block of its buckets.
    """
    ends = links.groupBy("a").agg(F.collect_set("b").alias("ends"))
    return written(ends.select(F.explode(F.array_append("ends", F.col("a"))).alias("a"), F.array_min("ends").alias("b"))
                   .distinct(), "near-duplicates")


def _split_pools(pools: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pools larger than a block, split into nodes that surviving pairs connect; nodes left alone go.

    ``pools`` has node and component, ``nodes`` node, signature and buckets.
    """
    large = pools.groupBy("component").count().where(F.col("count") > BLOCK_TEXTS).select("component")
    members = written(pools.join(large, "component").join(nodes, "node").select("node", "signature", "buckets"), "near-duplicates")
    inside = members.select("node", "signature", F.explode("buckets").alias("bucket"))
    sizes = inside.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_SIGNATURES).cast("int").alias("blocks"),
                                         F.count("*").alias("n")).where("n > 1")
    units = (inside.join(sizes, "bucket")
             .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
                     "node", "signature"))
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_join_signatures, "a binary, b binary")
    return pools.join(large, "component", "left_anti").select("node", "component").unionByName(
        connected_components(_through_least(links)))


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each unit: per node its links and the least node it hangs on."""
    for group in sorted_groups(batches, "unit"):
        group = group.combine_chunks()
        nodes = np.array(group.column("node").to_pylist(), object)
        _, once = np.unique(nodes, return_index=True)
        group, nodes = group.take(once), nodes[once]
        values, first = _shingles(Words(group.column("text").combine_chunks(), ALPHANUMERIC, lower=True))
        copies, block = (group.column(c).to_numpy() for c in ("copies", "block"))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        within = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        if not within and block.min() == block.max():
            continue
        x, y = similar_pairs(values, first, left, right, within)
        if not len(x):
            continue
        links = np.bincount(x, copies[y], len(nodes)) + np.bincount(y, copies[x], len(nodes))
        root = _classes(x, y, len(nodes))  # the least text of each class, as nodes are sorted
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes[linked], pa.binary()), pa.array(nodes[root[linked]], pa.binary()),
             pa.array(links[linked].astype(np.int64))], names=["a", "b", "links"])


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, others ignored) its class and number of links.

    class_id is the smallest id among all documents connected by links, and
    n_links the number of other documents that reach the similarity, copies
    included.  A document without partners, or without words, is its own class.
    text_key, a hash of the text, tells rows with a repeated id apart.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = written(texts.mapInArrow(
        _sketches, f"doc_id {id_type}, text_key bigint, node binary, buckets array<bigint>, signature binary"), "near-duplicates")
    nodes = written(sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.count("*").alias("copies"),
        F.min("signature").alias("signature"), F.min("buckets").alias("buckets")), "near-duplicates")
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    pools = written(connected_components(_through_least(
        placed.join(leaders, "bucket").select(F.col("node").alias("a"), F.col("leader").alias("b")))), "near-duplicates")
    pools = written(_split_pools(pools, nodes), "near-duplicates")
    members = pools.join(nodes, "node").select(
        "node", "component", "copies", F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"))
    members = members.join(texts, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
    members = written(members.select("node", "component", "copies", "text"), "near-duplicates")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.length("text")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    units = (members.join(sizes, "component")
             .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select(F.xxhash64("component", "low", "high").alias("unit"), "low", "high", "block", "node", "copies", "text"))
    links = written(units.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        _link_blocks, "a binary, b binary, links bigint"), "near-duplicates")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = connected_components(links.select("a", "b")).join(counts, "node", "left")
    classes = nodes.join(linked, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"), F.col("row.doc_id").alias("first_id"))
    ids = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = written(classes.join(ids, "component").select("node", "n_links", "class_id"), "near-duplicates")
    found = sketches.where("node IS NOT NULL").join(classes, "node").select("doc_id", "class_id", "n_links", "text_key")
    alone = sketches.where("node IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), "text_key")
    return found.unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id; all columns kept.

    Rows that repeat the id and the text of the one that stays, stay with it.
    """
    return without(docs, near_duplicate_classes(docs).where("NOT doc_id <=> class_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "class_id", "n_links")
