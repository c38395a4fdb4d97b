"""A text quality classifier on learned subword embeddings.

Every word, every pair of neighbouring words and every run of three or four bytes
of a text, hashed, has a learned vector.  A pair is hashed by the difference of its
words' hashes, so all words said twice in a row share one vector.  A text is the average of its vectors, and a softmax layer turns that
into the probability of good quality.  Vectors and layer are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts that
holds both labels alike.  For scoring, the product of each vector with the layer
is one number per feature, so a text's score is an average of looked-up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.byte_grams import gram_codes, text_bytes, text_slices
from flowsight.llm.words import Words, hash_limit, mix
from flowsight.session import table_path

BITS, WIDTH = 15, 16
#: Labelled texts to learn from, both labels together.
SAMPLE = 2000
#: The sample ends early once its texts have so many different features in all.
FEATURES = 20_000_000
EPOCHS, RATE = 10, 20.0
GOOD = 0.3


@dataclass
class QualityModel:
    """What each feature adds to the log-odds of good quality, and the log-odds without any."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes of the four kinds of features, each with the position where every text's begin."""
    data, bounds = text_bytes(texts)
    words = Words(texts)
    hashes = words.hashes()
    code = lambda h: (h >> np.uint64(64 - BITS)).astype(np.int64)
    # the first word of a text counts as following a word whose hash is greater by one
    before = np.append(np.uint64(0), hashes[:-1])[:len(hashes)]
    heads = words.first[:-1][words.counts > 0]
    before[heads] = hashes[heads] + np.uint64(1)
    return [(code(hashes), words.first), (code(mix(hashes - before)) + (3 << BITS), words.first)] + [
        (gram_codes(data, n, BITS).astype(np.int64) + (k << BITS), bounds) for k, n in ((1, 3), (2, 4))]


def _train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
    """``texts`` are the distinct features of each text and their shares of it."""
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (4 << BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(texts)):
            codes, share = texts[i]
            mean = share @ vectors[codes]
            odds = np.exp(np.clip(mean @ layer + bias, -30, 30))
            error = odds / odds.sum()
            error[labels[i]] -= 1
            vectors[codes] -= rate * share[:, None] * (layer @ error)
            layer -= 0.1 * np.outer(mean, error)
            bias -= 0.01 * error
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def _train_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model learned from the first rows (quality, codes, share) of a task, as one row."""
    texts, labels, held = [], [], 0
    for batch in batches:
        for codes, share, quality in zip(batch.column("codes"), batch.column("share"), batch.column("quality").to_pylist()):
            if held < FEATURES:
                texts.append((np.frombuffer(codes.as_py(), np.int32), np.frombuffer(share.as_py(), np.float32)))
                labels.append(quality)
                held += len(texts[-1][0])
    if len(set(labels)) == 2:
        model = _train(texts, np.array(labels))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])],
                                         names=["weights", "bias"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    Null ids, labels and texts are left out.  With fewer than two different
    labels every text gets the same score, one half.  One task fits the model on
    the sample; the driver gets the weights.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        F.col("doc_id").alias("_id"), "quality", F.xxhash64("doc_id").alias("key"))
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    limit = F.when(F.col("quality") == 1, hash_limit(SAMPLE / 2 / counts.get(1, 1))).otherwise(
        hash_limit(SAMPLE / 2 / counts.get(0, 1)))
    chosen = labels.where(F.col("key") <= limit)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                parts = _features(batch.column("text").slice(i, 1))
                codes, n = np.unique(np.concatenate([c for c, _ in parts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(i, 1), batch.column("quality").slice(i, 1).cast(pa.int32()),
                     pa.array([codes.astype(np.int32).tobytes()]), pa.array([(n / n.sum()).astype(np.float32).tobytes()])],
                    names=["key", "quality", "codes", "share"])

    # the sample is bounded, so it can go to every task that reads texts
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
              .select("key", "quality", "text").mapInArrow(run, "key bigint, quality int, codes binary, share binary"))
    found = sample.repartition(1).sortWithinPartitions("key", "codes").mapInArrow(
        _train_batches, "weights binary, bias double").first()
    if found is None:
        return QualityModel(np.zeros(4 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(found.weights), np.float32), found.bias)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of good quality; null counts as an empty text.

    Depends on the text alone, so repeated rows get the same; an empty table gives no rows.
    """

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            total, n = np.zeros(len(part)), np.zeros(len(part))
            for codes, first in _features(part):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[codes], dtype=np.float64)])
                total += sums[first[1:]] - sums[first[:-1]]
                n += np.diff(first)
            out.append(1 / (1 + np.exp(-np.clip(total / n + model.bias, -50, 50))))
        return pa.array(np.concatenate([*out, []]), pa.float64())

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by a checksum, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from its text alone."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
