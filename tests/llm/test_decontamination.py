"""Benchmark passages found by fingerprints against a search for every window."""

import hashlib
import random
import re

from flowsight.llm.decontamination import contaminated_documents, drop_contaminated, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    out = set()
    for doc_id, text in {(d[0], d[1]) for d in docs}:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            for i in range(len(v) - n + 1 if v else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == v[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add("null" if item_id is None else str(item_id))
        out.add((doc_id, len(w), len(hit), tuple(sorted(found))))
    return out


def made_up_rows():
    """Invented texts over few words, so that passages, repeats and near hits abound."""
    rng = random.Random(5)
    vocabulary = ["Alpha", "beta", "élan", "d4", "Übung", "ß", "x", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "\x00", "--"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 30, 10, 9, 7, 5, 25, 3])]
    items += [(8, ""), (9, None), (10, "..."), (None, text(14)), (2, text(11)), (1, items[1][1])]
    docs = [(i, text(rng.randrange(1, 60))) for i in range(40)]
    docs += [(100 + i, text(20) + item + text(9)) for i, (_, item) in enumerate(items) if item]
    docs += [(200, None), (201, ""), (202, " \n"), (None, items[0][1]), (203, items[1][1] * 400), (3, docs[3][1]),
             (4, "another text under a known id " + items[0][1])]
    return docs, items


def test_equals_brute_force(spark):
    docs, items = made_up_rows()
    found = find_benchmark_passages(
        spark.createDataFrame([(d, t, "en", 1) for d, t in docs], "doc_id long, text string, hash string, length int"),
        spark.createDataFrame([(i, t, "?") for i, t in items], "item_id long, text string, context string"))
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in found.collect()} == brute_force(docs, items)


def test_clean_documents_stay_and_empty_tables_work(spark):
    docs, items = made_up_rows()
    frame = spark.createDataFrame([(d, t, "en") for d, t in docs], "doc_id long, text string, lang string")
    listed = spark.createDataFrame(items, "item_id long, text string")
    clean = {(d, t) for d, _, h, _ in brute_force(docs, items) if not h for e, t in docs if e == d
             if not any(x[0] == d and x[2] for x in brute_force([(d, t)], items))}
    kept = drop_contaminated(frame, listed)
    assert kept.columns == frame.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} >= {c for c in clean if c[0] != 4}
    assert all(brute_force([(r.doc_id, r.text)], items).pop()[2] == 0 for r in kept.collect())
    assert drop_contaminated(frame, listed.limit(0)).count() == len(docs)
    assert find_benchmark_passages(frame.limit(0), listed).count() == 0


def test_report_of_tables(spark, tmp_path):
    docs, items = made_up_rows()
    docs = list({d[0]: d for d in docs if d[0] is not None}.values())
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = {(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
            for d, n, h, i in brute_force(docs, items)}
    assert {tuple(r) for r in contaminated_documents(spark, str(tmp_path)).collect()} == want
