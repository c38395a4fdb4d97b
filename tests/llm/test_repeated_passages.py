"""Repeated passages against counting every window."""

import random
import re
from collections import Counter

import pytest

from flowsight.llm import repeated_passages as rp


def brute_force(docs):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    windows = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    out = []
    for (doc_id, _), w in zip(docs, split):
        gone = {j for i in range(len(w) - 34) if windows[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(map(str, out))


def made_up_rows():
    """Invented texts with copies, a very common passage, overlapping repeats and odd rows."""
    rng = random.Random(6)
    text = lambda n: [rng.choice("abcdefgh") + rng.choice("éxyz") + rng.choice("0123") for _ in range(n)]
    common, copy = text(60), text(90)
    rows = [(i, " ".join(text(rng.randrange(50)) + common[:rng.randrange(34, 60)] + text(20))) for i in range(60)]
    rows += [(100 + i, "\n".join(copy)) for i in range(12)]
    near = list(copy)
    near[45] = "Changed"
    loop = text(7)
    rows += [(200, " ".join(near)), (201, " ".join(loop * 20)), (202, " ".join(text(34))), (203, "same " * 36), (208, "again " * 5000),
             (204, None), (205, " \t "), (206, "\x1c".join(text(50))), (207, " ".join(text(30_000))),
             (None, " ".join(common)), (100, "\n".join(copy)), (0, " ".join(common[3:50] + text(9)))]
    return rows


@pytest.mark.parametrize("bucket", [200, 5])
def test_equals_counting_all_windows(spark, monkeypatch, bucket):
    monkeypatch.setattr(rp, "BUCKET", bucket)
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, start int")
    got = rp.remove_repeated_passages(docs).collect()
    assert sorted(str(tuple(r)) for r in got) == brute_force(rows)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_of_one_window_in_shared_buckets(spark, monkeypatch):
    monkeypatch.setattr(rp, "BUCKET", 1)
    rng = random.Random(7)
    rows = []
    for i in range(20):
        text = " ".join(f"w{rng.randrange(1000)}" for _ in range(35))
        rows += [(i, text), (100 + i, f"{text} end" if i % 2 else text)]
    got = rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(tuple(r)) for r in got) == brute_force(rows)


@pytest.mark.parametrize("text", ["a short text", "", None])
def test_single_text_without_a_window(spark, text):
    got = rp.remove_repeated_passages(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [str(tuple(r)) for r in got] == brute_force([(1, text)])


def test_a_text_that_repeats_itself_is_cut():
    """Made-up text of one word: strings stay short, and cover every window once."""
    batch = rp.pa.RecordBatch.from_arrays([[1], [2], ["word " * 10_000]], names=["doc_id", "text_key", "text"])
    (out,) = rp._runs(iter([batch]))
    runs = out.column("runs")[0].as_py()
    assert max(r["windows"] for r in runs) <= rp.LONGEST
    assert [w for r in runs for w in range(r["start"], r["start"] + r["windows"])] == list(range(10_000 - rp.WINDOW + 1))
