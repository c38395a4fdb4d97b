"""Dropping lines that many documents share, such as menus, notices and license lines.

Every line is normalised and hashed once, with its place in its document.  The
hashes alone are counted: in how many documents each occurs, and which of them
has the smallest id.  Lines found in too many documents go everywhere but there.
What travels back to a document is the list of places to drop; its text is then
put together again from the other lines, in their order.

All of it is SQL functions; hot lines are counted on each task before the shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.graphs import written
from flowsight.session import table_path

#: A line found in so many documents is repeated; shorter lines never are.
DOCUMENTS, LENGTH = 2, 10
_BLANKS = " \t\n\x0b\f\r"


def line_places(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every line of at least ``length`` characters: doc_id, text_key, its place ``at`` and a 128-bit hash.

    Lines are compared without ASCII white space at both ends and with A-Z in
    lower case.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(lower, "\n")).alias("at", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_BLANKS))).where(F.char_length("line") >= length)
    return lines.select("doc_id", "text_key", "at", F.xxhash64(F.lit(1), "line").alias("h1"),
                        F.xxhash64(F.lit(2), "line").alias("h2"))


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, others ignored): doc_id, n_lines, n_dropped and kept_text.

    A line found in at least ``documents`` documents stays only in the one with
    the smallest id, there at all its places.  Null and empty texts are one
    empty line.  Rows with the same id count as one document, those without an
    id as one that comes last.  An empty table gives no rows.
    """
    lines = written(line_places(docs, length), "repeated-lines")
    no_id = F.max(F.col("doc_id").isNull().cast("int"))
    # a table of its own, so that Spark can split the join's hot lines
    repeated = written(lines.groupBy("h1", "h2")
                       .agg((F.count_distinct("doc_id") + no_id).alias("documents"), F.min("doc_id").alias("first_id"))
                       .where(F.col("documents") >= documents).drop("documents"), "repeated-lines")
    dropped = (lines.join(repeated, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
               .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
               .agg(F.collect_set("at").alias("dropped")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    rest = F.expr(r"""transform(array(split(text, '\n', -1)), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n'))[0]""")
    return found.select(
        "doc_id", (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once lines that an earlier document holds are dropped."""
    left = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
