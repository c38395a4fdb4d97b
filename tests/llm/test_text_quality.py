"""Held-out accuracy of the quality classifier, and its answers for odd rows."""

import os

from flowsight.llm import text_quality as quality
from helpers import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = [sum(r.predicted == q for r in rows if r.quality == q) / len(s) for q, s in ((1, good), (0, bad))]
    print(f"area {ranked:.3f}, right among good {right[0]:.3f}, among bad {right[1]:.3f}")
    assert ranked > 0.95 and right[0] > 0.95 and right[1] > 0.8


def test_odd_rows(spark):
    rows = [(1, "fine text here"), (2, "BUY!! NOW!!"), (3, None), (4, ""), (None, "é" * 100_000), (1, "fine text here")]
    docs = spark.createDataFrame([(d, t, 0.5) for d, t in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1), (9, None), (8, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.learn_quality(docs, known)
        got = docs.select("doc_id", quality.quality_score(docs["text"], model).alias("s")).collect()
        assert len(got) == len(rows) and all(0 <= r.s <= 1 for r in got)
    assert docs.limit(0).select(quality.quality_score(docs["text"], model)).count() == 0
