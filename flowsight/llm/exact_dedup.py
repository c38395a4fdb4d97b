"""Exact deduplication of texts with streaming state that never expires.

Documents are landed once in the shared folder, each with the SHA-256 digest of
its text, where every run of ASCII white space counts as one space and null as
empty.  A stream reads the landing and keeps one entry of state per digest: how
many rows have it, and of the first row the id and the place of its content
(file and row).  The state lives in RocksDB, on disk, under the stream's
checkpoint; a stream restarted there goes on with everything it has seen.

A digest seen more than once is a hit.  For hits the full texts are compared
with the first row's, found through its place; should two different texts ever
share a digest, the job stops rather than drop one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.session import new_run_path, table_path

FILES_PER_BATCH = 1000
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # many small stores: no 4 MB of disk set aside for each
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def land(docs: DataFrame, path: str) -> None:
    """Add documents to the landing at ``path``: the row as it is, and its text's digest."""
    (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                 F.unhex(F.sha2(normalized(docs["text"]), 256)).alias("digest"))
     .write.mode("append").option("compression", "zstd").parquet(path))


def update_state(spark: SparkSession, landing: str, checkpoint: str) -> None:
    """Run the stream over what is new in the landing and add it to the digest state."""
    before = {key: spark.conf.get(key, None) for key in _STATE_ON_DISK}
    for key, value in _STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        rows = (spark.readStream.schema(spark.read.parquet(landing).schema)
                .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing))
        seen = rows.select("digest", _first_row()).groupBy("digest").agg(
            F.min("first").alias("first"), F.count(F.lit(1)).alias("copies"))
        (seen.writeStream.outputMode("update").format("noop").trigger(availableNow=True)
         .option("checkpointLocation", checkpoint).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _place() -> Column:
    return F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))


def _first_row() -> Column:
    """What orders the rows of a digest: the id, null last, then the place."""
    return F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"),
                    _place().alias("place")).alias("first")


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The state as a table: digest, first (id and place of the first row), copies."""
    state = spark.read.format("statestore").load(checkpoint)
    value = [f.name for f in state.schema["value"].dataType.fields]
    return state.select(F.col("key.digest").alias("digest"), F.col(f"value.`{value[0]}`").alias("first"),
                        F.col(f"value.`{value[1]}`").alias("copies"))


def judge(spark: SparkSession, landing: str, checkpoint: str) -> DataFrame:
    """One row per landed row: doc_id, place, digest, keep_id, group_size and kept."""
    landed = spark.read.parquet(landing)
    hits = read_state(spark, checkpoint).where("copies > 1")
    single = (landed.select("row.doc_id", _place().alias("place"), "digest").join(hits, "digest", "left_anti")
              .select("doc_id", "place", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"),
                      F.lit(True).alias("kept")))
    members = written(landed.select("row.doc_id", _place().alias("place"), "digest",
                                    normalized(F.col("row.text")).alias("content"))
                      .join(hits, "digest"), "exact-dedup")
    firsts = members.where(F.col("place") == F.col("first.place")).select(
        F.col("place").alias("_place"), F.col("content").alias("_content"))
    same = F.col("content") == F.col("_content")
    copies = (members.join(firsts, F.col("first.place") == F.col("_place"))
              .select("doc_id", "place", "digest",
                      F.when(same, F.col("first.doc_id"))
                      .otherwise(F.raise_error(F.lit("Different texts share a digest"))).alias("keep_id"),
                      "copies", (F.col("place") == F.col("first.place")).alias("kept")))
    return single.unionByName(copies).withColumnRenamed("copies", "group_size")


def find_copies(docs: DataFrame) -> tuple[DataFrame, str]:
    """Judge every row of ``docs`` (``doc_id``, ``text`` and any other columns).

    Of rows with equal texts the one with the smallest id is kept, a null id
    coming last; of rows with the same id, one.  An empty table gives no rows.
    Returns the judgement (see ``judge``) and the landing it refers to.
    """
    spark = docs.sparkSession
    run = new_run_path(spark, "exact-dedup")
    land(docs, f"{run}/landed")
    update_state(spark, f"{run}/landed", f"{run}/state")
    return judge(spark, f"{run}/landed", f"{run}/state"), f"{run}/landed"


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without the copies, all columns kept."""
    verdicts, landing = find_copies(docs)
    dropped = verdicts.where("NOT kept").select("place")
    landed = docs.sparkSession.read.parquet(landing).select("row", _place().alias("place"))
    return landed.join(dropped, "place", "left_anti").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document which equal one stays, and how many texts are equal to it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return find_copies(docs)[0].select("doc_id", "keep_id", "group_size", "kept",
                                       F.lower(F.hex("digest")).alias("text_sha256"))
