"""What the shards of a corpus must be, on invented documents with a hot source and copies."""

import random
from collections import defaultdict

from flowsight.llm import sharding


def shards_of(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.shard].append(r)
    return out


def test_shards_are_balanced_and_keep_copies_together(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(10, 900) + str(i), "hot" if i % 3 else f"s{i % 50}", "en") for i in range(6000)]
    rows += [(7000 + i, "copied text", f"s{i}", "de") for i in range(50)]
    rows += [(8000, None, None, None), (8001, "", "s1", None), (8002, None, "s2", "fr"), (None, "é" * 500, "hot", "en"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    got = sharding.balanced_shards(docs, ["source", "shard"]).collect()
    size = lambda text: len((text or "").encode()) + 16
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(d), size(t)) for d, t, _, _ in rows)
    shards = shards_of(got)
    assert sorted(shards) == list(range(40))
    totals = [sum(r.size for r in held) for held in shards.values()]
    assert max(totals) - min(totals) < 0.1 * sum(totals) / 40
    assert all(sorted(r.slot for r in held) == list(range(len(held))) for held in shards.values())
    assert len({r.shard for r in got if r.doc_id and 7000 <= r.doc_id < 7050}) == 1


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", "s"), (3, "b", "s")], "doc_id long, text string, source string")
    got = sharding.balanced_shards(docs, ["source"]).collect()
    assert len(got) == 3 and all(0 <= r.shard < 40 for r in got)
    assert sharding.balanced_shards(docs.limit(0), ["source"]).count() == 0
