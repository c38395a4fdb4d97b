"""Finding benchmark passages in training documents by winnowed fingerprints.

Words are lower-cased runs of ASCII digits, ASCII letters and non-ASCII
characters.  Of every ``span - gram + 1`` consecutive word grams, the one with
the least hash is kept as a fingerprint, on both sides.  Two texts that share
``span`` consecutive words therefore share a fingerprint inside them.  The
fingerprints are joined on their hash, and each hit is extended word by word
to both sides, which also discards hash collisions.  A passage that many
benchmark items share is compared once and then stands for all of them.

A benchmark item shorter than ``span`` words counts as found where all its
words occur in a row; its one fingerprint is the whole item.

Most fingerprints of a corpus occur in no benchmark.  A bitmap of fixed size,
made from the benchmark's fingerprints, lets the tasks that read the documents
drop most of those before the join; the join alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.llm.graphs import without, written
from flowsight.llm.words import ALPHANUMERIC, Words, lowest, slices
from flowsight.session import table_path

SPAN, GRAM = 10, 5
SIEVE_BITS = 1 << 22

_MARKS = "array<struct<hash: bigint, at: int, before: int, length: int, whole: boolean, context: string>>"
_MARK_TYPE = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("before", pa.int32()),
                                 ("length", pa.int32()), ("whole", pa.bool_()), ("context", pa.string())]))


def _marks(words: Words, span: int, gram: int, short: list[int], sieve: np.ndarray | None,
           items: bool) -> list[list[tuple]]:
    """Per text its fingerprints: hash, word position, and the words around with their layout.

    ``short`` lists the lengths below ``span`` of whole items: grams of these
    lengths are kept at every position, or for ``items`` where they are the
    whole text.
    """
    out: list[list[tuple]] = [[] for _ in words.counts]
    hashes = words.hashes()

    def keep(at: np.ndarray, values: np.ndarray, length: int, around: int, whole: bool) -> None:
        if sieve is not None:
            found = sieve[(values[at] & np.uint64(SIEVE_BITS - 1)).astype(np.int64)]
            at = at[found]
        for i in at.tolist():
            text = words.text[i]
            begin = max(words.first[text], i - around)
            end = min(words.first[text + 1], i + length + around)
            out[text].append((int(values[i].astype(np.int64)), int(i - words.first[text]), int(i - begin), length, whole,
                              words.joined(begin, end).decode("utf-8", "replace")))

    values, inside = words.grams(hashes, gram)
    width = span - gram + 1
    at = lowest(values, width)
    at = np.unique(at[words.text[:len(at)] == words.text[span - 1:span - 1 + len(at)]])
    keep(at, values, gram, span - gram, False)
    for length in short:
        values, inside = words.grams(hashes, length)
        values = values ^ np.uint64(0x5BD1E995)
        if items:
            inside = inside & (words.counts[words.text[:len(inside)]] == length)
        keep(np.flatnonzero(inside), values, length, 0, True)
    return out


def _fingerprints(texts: DataFrame, keys: str, span: int, gram: int, short: list[int],
                  sieve: np.ndarray | None, items: bool) -> DataFrame:
    """Key columns, ``n_words`` and the array ``marks`` for every row of (keys, text)."""
    names = [f.name for f in texts.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), ALPHANUMERIC, lower=True)
                marks = _marks(words, span, gram, short, sieve, items)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names]
                    + [pa.array(words.counts, pa.int64()), pa.array(marks, _MARK_TYPE)],
                    names=[*names, "n_words", "marks"])

    return texts.mapInArrow(run, f"{keys}, n_words bigint, marks {_MARKS}")


def _sieve(items: DataFrame) -> np.ndarray:
    """Which remainders of the hash occur among the items' fingerprints; its size is fixed."""
    bit = F.expr(f"hash & {SIEVE_BITS - 1}")
    found = (items.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")))
    out = np.zeros(SIEVE_BITS + 65536, bool)
    for part, bits in found.collect():
        set_ = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little")
        begin = (part - 1) * 32768 + 1 if part else 0
        out[begin:begin + len(set_)] |= set_.astype(bool)
    return out


@F.udf(T.StructType().add("begin", "integer").add("end", "integer"), useArrow=True)
def _extended(at, before, length, context, item_before, item_context, span):
    """The word positions a hit covers once extended to both sides, or null if fewer than ``span``."""
    a, b = context.split(" "), item_context.split(" ")
    if a[before:before + length] != b[item_before:item_before + length]:
        return None
    left, right = 0, length
    while left < min(before, item_before) and a[before - left - 1] == b[item_before - left - 1]:
        left += 1
    while before + right < len(a) and item_before + right < len(b) and a[before + right] == b[item_before + right]:
        right += 1
    return {"begin": at - left, "end": at + right} if left + right >= span else None


def find_benchmark_passages(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns doc_id, text_key (a hash of
    the text), n_words, n_hit, item_ids (sorted as text).  Null and empty texts
    have no words and no hits.  Rows that repeat both id and text give one row;
    a null id is an id like others.  An item with no words is never found; a
    null item id is reported as 'null'.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    marks = (_fingerprints(items, "item string", span, gram, list(range(1, span)), None, items=True)
             .select("item", F.explode("marks").alias("m"))
             .select("item", "m.hash", F.col("m.before").alias("item_before"), F.col("m.length").alias("item_length"),
                     F.col("m.whole").alias("item_whole"), F.col("m.context").alias("item_context"))
             .groupBy("hash", "item_before", "item_length", "item_whole", "item_context")
             .agg(F.collect_set("item").alias("items")))
    short = [r.item_length for r in marks.where("item_whole").select("item_length").distinct().collect()]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    read = written(_fingerprints(texts, f"doc_id {id_type}, text_key bigint", span, gram, short, _sieve(marks), items=False),
                   "decontamination")
    needed = F.when(F.col("whole"), F.col("length")).otherwise(F.lit(span))
    met = (read.select("doc_id", "text_key", F.explode("marks").alias("m")).select("doc_id", "text_key", "m.*")
           .join(marks, "hash").where("length = item_length AND whole = item_whole"))
    hits = met.select("doc_id", "text_key", "items", _extended(
        "at", "before", "length", "context", "item_before", "item_context", needed).alias("hit")).where("hit IS NOT NULL")
    every = read.select("doc_id", "text_key", "n_words").unionByName(hits, allowMissingColumns=True)
    return (every.groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("doc_id", "text_key", "n_words",
                    F.expr("size(array_distinct(flatten(transform(hits, h -> sequence(h.begin, h.end - 1)))))")
                    .cast("long").alias("n_hit"),
                    F.array_sort("items").alias("item_ids")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark's items, clean documents included."""
    found = find_benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")),
                                    spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns kept."""
    return without(docs, find_benchmark_passages(docs, items).where("n_hit > 0"))
