"""Connected components of a distributed graph, and groups of sorted Arrow rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.session import new_run_path


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, and safe from lost executors."""
    path = new_run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text are not in ``gone`` (doc_id, text_key); all columns kept, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("key"))
    gone = gone.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    return rows.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left_anti").select("row.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``): node and its least node.

    Alternates two steps until nothing changes: every node hands the least node
    it knows to its larger neighbours, then to its smaller ones.  The number of
    steps grows with the logarithm of the graph, and no step collects a node's
    neighbours in one place.  Loops are allowed; a node without edges must
    come as a loop to be returned.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                    .distinct(), "components")
    mark = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        links = written(larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to"))))
            .alias("e")).select("e.*").where("node <> to").distinct(), "components")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first()
        if now == mark:
            break
        mark = now
    stars = links.select("node", F.col("to").alias("component"))
    return stars.union(stars.select("component", "component")).union(loops).groupBy("node").agg(
        F.min("component").alias("component"))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and keys[begin] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.Table.from_batches(held)


def merged(batches: Iterator[pa.RecordBatch], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, as many small ones are slow to pass on."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
