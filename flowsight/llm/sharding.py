"""Shards of nearly equal bytes by k-d tree partitioning over the documents' metadata.

Documents with equal texts form one unit and stay together.  The tree starts
with all units.  A part that holds several shards is split along the metadata
dimension in which it is widest, at the point that divides its bytes in
proportion to the shards on both sides.  Each dimension is a whole number with a
hash of the text in its low bits, so that a value that very many documents share
can be split too.

Split points come from byte counts in bins, narrowed until the bin at the split
is small; the driver sees only these counts, at most ``BINS`` per part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.session import table_path

SHARDS, ROW_BYTES = 40, 16
BINS, SMALL = 2048, 0.0005
SLOTS_AT_ONCE = 20_000
_LOW = 32  # bits of the hash below the value


def _dimensions(docs: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Each column as a value of 30 bits: numbers by size, other values by a hash; null as 0."""
    out = {}
    for i, name in enumerate(columns):
        numeric = docs.schema[name].dataType.typeName() in ("long", "integer", "short", "byte", "double", "float")
        value = F.log2(F.greatest(F.abs(F.col(name)), F.lit(0)) + 1) * (1 << 24) if numeric \
            else F.pmod(F.xxhash64(name), F.lit(1 << 30))
        out[f"d{i}"] = F.least(F.coalesce(value, F.lit(0)).cast("long"), F.lit((1 << 30) - 1))
    return out


def _part(splits: dict[int, tuple[str, int]]) -> Column:
    """The number of the part a unit falls into: 1 is the root, 2n and 2n + 1 lie below n."""
    def below(n: int) -> Column:
        if n not in splits:
            return F.lit(n)
        name, point = splits[n]
        return F.when(F.col(name) < point, below(2 * n)).otherwise(below(2 * n + 1))
    return below(1)


def _points(units: DataFrame, wanted: dict[int, tuple[str, float, int, int]]) -> dict[int, tuple[str, int]]:
    """For each part (dimension, share of bytes on the left, least and greatest value) where to split it."""
    left, total, found = defaultdict(int), {}, {}
    while wanted:
        key = low = width = F.lit(None).cast("long")
        for part, (name, _, least, most) in wanted.items():
            here = F.col("part") == part
            key = F.when(here & F.col(name).between(least, most), F.col(name)).otherwise(key)
            low = F.when(here, F.lit(least)).otherwise(low)
            width = F.when(here, F.lit((most - least) // BINS + 1)).otherwise(width)
        bins = defaultdict(list)
        for r in (units.select("part", "bytes", key.alias("key"), F.floor((key - low) / width).alias("bin"))
                  .where("key IS NOT NULL").groupBy("part", "bin")
                  .agg(F.sum("bytes").alias("bytes"), F.min("key").alias("least"), F.max("key").alias("most"))
                  .orderBy("part", "bin").collect()):
            bins[r.part].append(r)
        narrowed = {}
        for part, (name, share, _, _) in wanted.items():
            sums = list(accumulate(r.bytes for r in bins[part]))
            total.setdefault(part, sums[-1])
            goal = share * total[part] - left[part]
            i = min(bisect_left(sums, goal), len(sums) - 1)
            r = bins[part][i]
            if r.bytes > SMALL * total[part] and r.least < r.most:
                left[part] += sums[i] - r.bytes
                narrowed[part] = name, share, r.least, r.most
            else:
                before = sums[i] - r.bytes
                found[part] = name, r.most + 1 if sums[i] - goal < goal - before else r.least
        wanted = narrowed
    return found


def balanced_shards(docs: DataFrame, metadata: list[str], shards: int = SHARDS) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_key, shard and slot, its place in the shard from 0.

    Size is the text's UTF-8 bytes, none for null, plus ``ROW_BYTES``.  Rows with
    equal texts share a shard, null being a text of its own; a group larger than
    a shard makes that shard larger.  Repeated rows get slots each.  With fewer
    units than shards some shards stay empty, as all do for an empty table.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    dimensions = _dimensions(docs, metadata)
    rows = written(docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
                               size.alias("size"), *[v.alias(k) for k, v in dimensions.items()]), "sharding")
    spread = F.shiftrightunsigned(F.xxhash64("text_key"), 64 - _LOW)
    units = written(rows.groupBy("text_key").agg(F.sum("size").alias("bytes"), *[F.min(d).alias(d) for d in dimensions])
                    .select("text_key", "bytes", *[(F.shiftleft(F.col(d), _LOW) + spread).alias(d) for d in dimensions]),
                    "sharding")
    splits: dict[int, tuple[str, int]] = {}
    open_, first = {1: shards}, {1: 0}
    while any(n > 1 for n in open_.values()):
        placed = units.withColumn("part", _part(splits))
        ranges = {r.part: r for r in placed.groupBy("part").agg(
            *[f(d).alias(f"{d}_{f.__name__}") for d in dimensions for f in (F.min, F.max)]).collect()}
        wanted = {}
        for part, n in open_.items():
            if n > 1 and part in ranges:
                r = ranges[part].asDict()
                name = max(dimensions, key=lambda d: r[f"{d}_max"] - r[f"{d}_min"])
                wanted[part] = name, (n // 2) / n, r[f"{name}_min"], r[f"{name}_max"]
        splits |= _points(placed, wanted)
        below = {}
        for part, n in open_.items():
            if part in splits:
                below |= {2 * part: n // 2, 2 * part + 1: n - n // 2}
                first |= {2 * part: first[part], 2 * part + 1: first[part] + n // 2}
            else:
                below[part] = 1
        open_ = below
    shard = F.element_at(F.create_map(*[F.lit(v).cast("int") for part in open_ for v in (part, first[part])]), _part(splits))
    placed = rows.join(units.select("text_key", shard.alias("shard")), "text_key")
    return with_slots(placed.select("doc_id", "size", "text_key", "text_crc32", "shard"), shards)


def with_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, in pieces that tasks can hold."""
    placed = written(placed, "sharding").withColumn("place", F.struct("_metadata.file_name", "_metadata.row_index"))
    pieces = max(1, placed.count() // (shards * SLOTS_AT_ONCE))
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("place"), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "piece").count()
              .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    at = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("place"))
    return (placed.withColumn("at", at).join(starts, ["shard", "piece"])
            .withColumn("slot", F.col("start") + F.col("at") - 1).drop("place", "piece", "at", "start"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, by source, language and length."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return balanced_shards(docs, ["source", "lang", "n_chars"]).select(
        "doc_id", "size", F.coalesce("text_crc32", F.lit(0)).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
