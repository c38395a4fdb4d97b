"""Packing tokenized documents into as few training sequences as possible.

Only a document longer than a sequence is cut, into full pieces and a rest.
Full pieces are sequences of their own; the others are packed by a grouping
genetic algorithm.  The pieces are dealt at random to groups of about
``GROUP`` pieces.  Each group has ``ISLANDS`` populations that evolve on their
own, spread over the cluster.  After an epoch the best packing of each island
moves on to the next island of its group, beside the island's own best.

Crossover injects well-filled sequences of one packing as a whole into another,
removes the sequences there that hold the same pieces, and puts the pieces
displaced by that back by best fit, the longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.llm.tokens import Encoder, tokenizer_text
from flowsight.llm.words import slices
from flowsight.session import table_path

CAPACITY, SEPARATOR = 2048, 0
GROUP, ISLANDS, EPOCHS = 8192, 3, 2
POPULATION, CHILDREN = 4, 8


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, each document ended by a separator."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                row, start, pieces = [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = np.append(encoder.ids(text or ""), np.uint32(SEPARATOR)).astype("<u4")
                    for k in range(0, len(ids), capacity):
                        row.append(i)
                        start.append(k)
                        pieces.append(ids[k:k + capacity])
                columns = {"doc_id": part.column("doc_id").take(pa.array(row)),
                           "piece": pa.array([k // capacity for k in start], pa.int32()),
                           "start": pa.array(start, pa.int64()), "length": pa.array(map(len, pieces), pa.int64()),
                           "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([p.astype(np.int32) for p in pieces], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def best_fit(pieces: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> None:
    """Put each piece, longest first, where the least room is left; open a bin where none fits."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for r more ids
    for b, held in enumerate(bins):
        room = capacity - sum(lengths[i] for i in held)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in sorted(pieces, key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        by_room[room - length].append(b)
        rooms |= 1 << (room - length)


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; of as many, the more unevenly filled."""
    return -len(bins), sum((sum(lengths[i] for i in held) / capacity) ** 2 for held in bins)


def crossover(taker: list[list[int]], giver: list[list[int]], lengths: list[int], capacity: int,
              rng: np.random.Generator) -> list[list[int]]:
    """A packing with some of the giver's best-filled bins and the taker's other bins."""
    fill = np.array([sum(lengths[i] for i in held) for held in giver]) + rng.uniform(0, capacity / 8, len(giver))
    chosen = np.argsort(-fill)[:max(1, int(len(giver) * rng.uniform(0.2, 0.6)))]
    injected = [giver[b] for b in chosen]
    taken = {i for held in injected for i in held}
    kept, displaced = [], []
    for held in taker:
        if taken.isdisjoint(held):
            kept.append(held)
        else:
            displaced += [i for i in held if i not in taken]
    # the emptiest bins are opened again, so that their pieces can fill others
    kept.sort(key=lambda held: sum(lengths[i] for i in held), reverse=True)
    for _ in range(len(kept) // 20):
        displaced += kept.pop()
    child = [list(held) for held in injected + kept]
    best_fit(displaced, lengths, child, capacity)
    return child


def evolve(lengths: list[int], elites: list[list[int]], seed: int, capacity: int = CAPACITY) -> list[int]:
    """The bin of each piece in the best packing found from the given ones and new ones.

    A packing with no more bins than any packing needs ends the search at once.
    """
    rng = np.random.default_rng(seed)
    least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    population = []
    for elite in elites:
        bins: list[list[int]] = [[] for _ in range(max(elite, default=-1) + 1)]
        for i, b in enumerate(elite):
            bins[b].append(i)
        population.append(bins)
    while len(population) < POPULATION and not any(len(held) <= least for held in population):
        bins = []
        if population or elites:  # a random part is packed first, the rest around it
            best_fit(np.flatnonzero(rng.random(len(lengths)) < 0.3).tolist(), lengths, bins, capacity)
        placed = {i for held in bins for i in held}
        best_fit([i for i in range(len(lengths)) if i not in placed], lengths, bins, capacity)
        population.append(bins)
    rank = lambda bins: fitness(bins, lengths, capacity)
    population.sort(key=rank, reverse=True)
    for _ in range(CHILDREN):
        if len(population[0]) <= least or len(population) < 2:
            break
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(crossover(population[a], population[b], lengths, capacity, rng))
        population.sort(key=rank, reverse=True)
        population.pop()
    out = [0] * len(lengths)
    for b, held in enumerate(population[0]):
        for i in held:
            out[i] = b
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    An empty table gives no rows; repeated rows are packed each for itself.
    """
    pieces = written(pieces, "packing").withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index"))
    full = pieces.where(F.col("length") == capacity).drop("place").select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // GROUP))
    dealt = written(rest.groupBy(F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group"))
                    .agg(F.collect_list(F.struct("length", "place")).alias("pieces")), "packing")

    @F.pandas_udf("array<int>")
    def evolved(lengths: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([evolve(n.tolist(), [e.tolist() for e in old], s, capacity)
                          for n, old, s in zip(lengths, elites, seed)])

    islands = dealt.select("group", F.expr("transform(pieces, p -> cast(p.length as int))").alias("lengths"),
                           F.expr(f"array_repeat(cast(array() as array<int>), {ISLANDS})").alias("best"))
    for epoch in range(EPOCHS):
        # each island starts from its own best packing and that of the island before it
        spread = islands.select("group", "lengths", "best", F.explode(F.expr(f"sequence(0, {ISLANDS - 1})")).alias("island"))
        elites = F.expr(f"filter(array(best[island], best[(island + 1) % {ISLANDS}]), e -> size(e) > 0)")
        islands = (spread.select("group", "lengths", elites.alias("elites"), "island")
                   .repartition(min(groups * ISLANDS, 10_000), "group", "island")
                   .withColumn("found", evolved("lengths", "elites", F.hash("group", "island", F.lit(epoch))
                                                .bitwiseAND(0x7FFFFFFF)))
                   .groupBy("group").agg(F.first("lengths").alias("lengths"),
                                         F.array_sort(F.collect_list(F.struct("island", "found"))).alias("found"))
                   .select("group", "lengths", F.col("found.found").alias("best")))
    best = islands.select("group", F.expr("array_sort(best, (a, b) -> array_max(a) - array_max(b))[0]").alias("bins"))
    placed = (dealt.join(best, "group")
              .select("group", F.posexplode(F.arrays_zip("pieces", "bins")).alias("at", "p"))
              .select((F.col("group") * (1 << 20) + F.col("p.bins")).alias("sequence_id"), "at",
                      F.col("p.pieces.place").alias("place"), F.col("p.pieces.length").alias("n")))
    before = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("place", "sequence_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return full.unionByName(rest.join(placed, "place").drop("place"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file (see ``tokenizer_text``).
    Null and empty texts are a separator alone.
    """
    return pack(token_pieces(docs, tokenizer_text(tokenizer), capacity), capacity)


def training_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, at most ``capacity`` each."""
    pieces = pack(token_pieces(docs, tokenizer_text(tokenizer), capacity, with_ids=True), capacity)
    return pieces.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p.ids)).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
