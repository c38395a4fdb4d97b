"""Removing passages of ``WINDOW`` words or more that also occur elsewhere.

Words are runs of anything but ASCII white space.  A window is ``WINDOW``
consecutive words of one document, and its minimizer is the word gram in it with
the least hash.  Consecutive windows with the same minimizer overlap almost
fully, so they travel as one packed string (a super-k-mer), and equal windows
always meet in the bucket of their minimizer, where sorting counts them exactly.

A minimizer that occurs once in the corpus cannot belong to a repeated window;
its strings are never made.  A string holds a bounded number of windows.
The strings of a very frequent minimizer are dealt
over several buckets.  Each of these settles the windows that it holds twice and
passes on one digest per distinct window, so what meets in the second step is
bounded by the number of buckets, not of copies.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import merged, sorted_groups, written
from flowsight.llm.words import Words, lowest, slices
from flowsight.session import table_path

WINDOW, GRAM = 35, 8
BUCKET = 200
#: Windows of one packed string at most: as many as can share a gram that occurs once.
LONGEST = WINDOW - GRAM + 1

_RUNS = "array<struct<minimizer: bigint, start: int, windows: int, again: boolean>>"
_RUN_TYPE = pa.list_(pa.struct([("minimizer", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                               ("again", pa.bool_())]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the runs of windows that share a minimizer, and whether it occurs again within the run."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            values, _ = words.grams(words.hashes(), GRAM)
            at = lowest(values, WINDOW - GRAM + 1)
            inside = words.text[:len(at)] == words.text[WINDOW - 1:WINDOW - 1 + len(at)]
            least = values[at]
            new = np.append(True, least[1:] != least[:-1])[:len(at)]
            begins = np.flatnonzero(inside & (new | ~np.append(False, inside[:-1])[:len(at)]))
            stops = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
            ends = np.minimum(np.append(begins[1:], len(at)), stops[np.searchsorted(stops, begins, side="right")]
                              if len(stops) else 0)[:len(begins)]
            pieces = -(-(ends - begins) // LONGEST)  # a text that repeats itself is one run, however long
            place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begins = np.repeat(begins, pieces) + place * LONGEST
            ends = np.minimum(begins + LONGEST, np.repeat(ends, pieces))
            text = words.text[begins]
            runs = pa.StructArray.from_arrays(
                [pa.array(least[begins].view(np.int64)), pa.array((begins - words.first[text]).astype(np.int32)),
                 pa.array((ends - begins).astype(np.int32)), pa.array(at[begins] != at[ends - 1])], fields=list(_RUN_TYPE.value_type))
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.ListArray.from_arrays(offsets, runs).cast(_RUN_TYPE)],
                names=["doc_id", "text_key", "runs"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed string of every run that is asked for."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows, columns = [], ([], [], [], [])
            for i, wanted in enumerate(part.column("wanted")):
                if not wanted.is_valid:
                    continue
                words = part.column("text")[i].as_py().encode().split()
                packed = b" ".join(words)
                place = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
                for run in wanted.as_py():
                    begin, end = run["start"], run["start"] + run["windows"] + WINDOW - 1
                    rows.append(i)
                    for column, value in zip(columns, (run["bucket"], run["shared"], begin,
                                                       packed[place[begin]:place[end] - 1])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), part.column("text_key").take(pa.array(rows, pa.int64())),
                 pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.binary())],
                names=["doc_id", "text_key", "bucket", "shared", "start", "words"])


def _windows(packed: bytes) -> list[bytes]:
    cuts = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    begins, ends = [0, *(c + 1 for c in cuts)], [*cuts, len(packed)]
    return [packed[a:b] for a, b in zip(begins, ends[WINDOW - 1:])]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges repeated within each bucket; for shared buckets also a digest of every distinct window."""
    for group in sorted_groups(batches, "bucket"):
        packed, start = group.column("words").to_pylist(), group.column("start").to_pylist()
        rows, begins, ends, digests = [], [], [], []
        copies = Counter(packed)
        windows = {p: _windows(p) for p in copies}
        every = sorted(w for held in windows.values() for w in held)
        repeated = {a for a, b in zip(every, every[1:]) if a == b}
        handled, passed_on = set(), set()  # apart, as a string of one window equals it
        shared = group.column("shared").to_pylist()
        for row, p in enumerate(packed):
            last = None
            for i, window in enumerate(windows[p]):
                if copies[p] > 1 or window in repeated:
                    if last == i - 1:
                        ends[-1] += 1
                    else:
                        rows.append(row)
                        begins.append(start[row] + i)
                        ends.append(start[row] + i + WINDOW)
                        digests.append(None)
                    last = i
            if shared[row] and p not in handled:
                handled.add(p)
                for i, window in enumerate(windows[p]):
                    if window not in passed_on:
                        passed_on.add(window)
                        rows.append(row)
                        begins.append(start[row] + i)
                        ends.append(start[row] + i + WINDOW)
                        digests.append(hashlib.blake2b(window, digest_size=16).digest())
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [group.column(c).combine_chunks().take(at) for c in ("doc_id", "text_key")]
            + [pa.array(begins, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "text_key", "begin", "end", "digest"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text outside its ranges."""
    for batch in batches:
        for part in slices(batch, "text"):
            counts, removed, texts = [], [], []
            for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges")):
                words = (text or "").encode().split()
                if ranges.is_valid:
                    keep = np.ones(len(words), bool)
                    for r in ranges.as_py():
                        keep[r["begin"]:r["end"]] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                else:
                    kept = words
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def _with_texts(texts: DataFrame, found: DataFrame) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same: Column = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return texts.join(found, same, "left").drop("_id", "_key")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and kept_text, its other words joined by one space.

    A word goes if a window over it has the same words as a window that starts
    anywhere else, in any document, this one included; so the first occurrence
    goes too.  Null and empty texts have no words, and texts shorter than a
    window keep all of theirs.  Repeated rows are occurrences like others.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    keys = f"doc_id {id_type}, text_key bigint"
    runs = (written(texts.mapInArrow(_runs, f"{keys}, runs {_RUNS}"), "passages")
            .select("doc_id", "text_key", F.explode("runs").alias("r")).select("doc_id", "text_key", "r.*"))
    frequent = runs.groupBy("minimizer").agg(F.expr("sum(if(again, 2, 1))").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET)
    wanted = (runs.join(frequent, "minimizer")
              .withColumn("bucket", F.xxhash64("minimizer", F.pmod(F.xxhash64("doc_id", "text_key", "start"), parts)))
              .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
                  "bucket", (parts > 1).alias("shared"), "start", "windows")).alias("wanted")))
    strings = _with_texts(texts, wanted).mapInArrow(
        _strings, f"{keys}, bucket bigint, shared boolean, start int, words binary")
    found = written(strings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: merged(_count(batches)), f"{keys}, begin int, end int, digest binary"), "passages")
    open_ = found.where("digest IS NOT NULL")
    twice = open_.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    ranges = (found.where("digest IS NULL").drop("digest").unionByName(open_.join(twice, "digest").drop("digest"))
              .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))
    return _with_texts(texts, ranges).mapInArrow(
        _kept, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are removed."""
    left = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
