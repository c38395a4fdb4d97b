"""Near-duplicate classes and link counts against comparing all pairs."""

import random
import re

import numpy as np

from flowsight.llm import near_duplicates as nd
from flowsight.llm.graphs import connected_components


def shingles(text):
    w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9:
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return {(d, least[root(i)], links[i]) for i, (d, _) in enumerate(rows)}


def made_up_rows():
    """Invented texts: a large group of near copies, chains, copies, short and odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgéß") for _ in range(6))
    base = [word() for _ in range(120)]
    rows, n = [], 0
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = word()
        rows.append((n := n + 1, " ".join(copy)))
    chain = [word() for _ in range(100)]
    for i in range(12):
        rows.append((n := n + 1, " ".join(chain)))
        chain[i * 8:i * 8 + 2] = [word(), word()]
    for text in ["", None, "...", "one", "One!", "two words", "a b c d e", "a b c d e", "a b c d e f",
                 " ".join(word() for _ in range(60_000))]:
        rows.append((n := n + 1, text))
    for _ in range(80):
        rows.append((n := n + 1, " ".join(base[:20] + [word() for _ in range(60)])))
    return rows


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 16)
    frame = spark.createDataFrame([(d, t, "n") for d, t in rows], "doc_id long, text string, node string")
    got = {(r.doc_id, r.class_id, r.n_links) for r in nd.near_duplicate_classes(frame).collect()}
    assert got == brute_force(rows)


def test_texts_that_share_boilerplate_are_not_pooled():
    """Signatures of texts that are 0.4 alike, and of two groups that are 0.9 alike."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, (3, nd.BANDS * nd.BAND_ROWS), dtype=np.uint8)
    def drawn(of, similarity, n):
        fresh = rng.integers(0, 256, (n, base.shape[1]), dtype=np.uint8)
        return np.where(rng.random(fresh.shape) < similarity, base[of], fresh)
    signatures = np.concatenate([drawn(0, 0.63, 1500), drawn(1, 0.95, 600), drawn(2, 0.95, 50)])
    root = nd.joined_nodes(signatures)
    assert len(set(root[:1500])) > 1450  # a pair in 10,000 survives by chance
    assert set(root[1500:2100]) == {1500}
    assert len(set(root[2100:])) == 1


def test_large_groups_need_few_links(spark, monkeypatch):
    """Made-up near copies, which share buckets with different ones of each other: about a link each, not one per bucket."""
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(w if rng.random() > 0.01 else f"x{rng.random()}" for w in base)) for i in range(300)]
    counts = []
    def counted(edges):
        counts.append(edges.where("a <> b").distinct().count())
        return connected_components(edges)
    monkeypatch.setattr(nd, "connected_components", counted)
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 64)
    classes = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.class_id, r.n_links) for r in classes.collect()} == brute_force(rows)
    assert max(counts[:2]) < 2 * len(rows)


def test_one_of_each_class_stays(spark):
    rows = made_up_rows()[:80]
    frame = spark.createDataFrame([(d, t, "n") for d, t in rows], "doc_id long, text string, node string")
    left = nd.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {c for _, c, _ in brute_force(rows)}
    odd = spark.createDataFrame([(None, "a b c d e"), (1, "x y z"), (1, "x y z"), (1, None)], frame.schema[:2])
    assert nd.drop_near_duplicates(odd).count() == 4
    assert nd.near_duplicate_classes(frame.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    for n in range(nd.STEP, nd.VALUES + 1, nd.STEP):
        assert 0 < nd.fewest_matches(n) < n * nd.THRESHOLD
        assert (rng.binomial(n, nd.THRESHOLD, 100_000) < nd.fewest_matches(n)).mean() < 1e-3


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90), (7, 7), (200, 200)]
    got = {(r.node, r.component) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(1, 41)} | {(90, 90), (95, 90), (100, 90), (200, 200)}
