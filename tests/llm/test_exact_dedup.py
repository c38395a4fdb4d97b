"""Exact deduplication against grouping in plain Python, and state across runs."""

import hashlib
import re
from collections import defaultdict

from flowsight.llm import exact_dedup


def rows():
    """Invented documents: copies that differ in white space, nulls, repeated ids."""
    texts = ["a b", "a  b", "a\t\n b", " a b", "a b", "", None, " ", "long " * 50_000, "long\n" * 50_000, "é", "é"]
    out = [(20 - i, t, "x") for i, t in enumerate(texts)] + [(7, "twice", "y"), (7, "twice", "y"), (None, "a b", "z")]
    return out + [(100 + i, "hot", "h") for i in range(300)]


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equals_grouping(spark, tmp_path):
    groups = defaultdict(list)
    for doc_id, text, _ in rows():
        groups[norm(text)].append(doc_id)
    frame = spark.createDataFrame(rows(), "doc_id long, text string, digest string")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = exact_dedup.exact_copies(spark, str(tmp_path)).collect()
    least = lambda ids: min(ids, key=lambda i: (i is None, i or 0))
    want = [(d, least(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = exact_dedup.drop_copies(frame)
    assert left.columns == frame.columns
    assert sorted(norm(r.text) for r in left.collect()) == sorted(groups)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.drop_copies(frame).count() == 0


def test_state_survives_between_runs(spark, tmp_path):
    for part in ([(5, "same"), (6, "other")], [(3, "same"), (9, "new")]):
        exact_dedup.land(spark.createDataFrame(part, "doc_id long, text string"), f"{tmp_path}/landed")
        exact_dedup.update_state(spark, f"{tmp_path}/landed", f"{tmp_path}/state")
    got = exact_dedup.judge(spark, f"{tmp_path}/landed", f"{tmp_path}/state").collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {
        (5, 3, 2, False), (3, 3, 2, True), (6, 6, 1, True), (9, 9, 1, True)}
