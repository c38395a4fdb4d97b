"""Line deduplication against a plain Python version."""

import hashlib
from collections import defaultdict

from flowsight.llm import repeated_lines

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        first = lambda ids: min(ids, key=lambda i: (i is None, i or 0))
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or first(holders[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(map(str, out))


def rows():
    """Invented documents with shared lines, odd white space, repeated ids and very long texts."""
    shared, accents = "All rights reserved.", "Éléphants à l'eau"
    texts = [f"{shared}\nown line one\n{shared}", f"  {shared.upper()}\t\nown line two", f"{accents}\r\nx", accents.upper(), accents,
             None, "", "\n\n", "short\nshort", "short", "123456789\n1234567890", "123456789\n1234567890\n",
             "\n".join(f"line number {i % 700} of many" for i in range(5000)), "line number 3 of many", "\x0b" + shared + "\x0c\n\xa0" + shared]
    out = [(50 - i, t) for i, t in enumerate(texts)]
    return out + [(7, "twice the same\nrow in here"), (7, "twice the same\nrow in here"), (7, "twice the same"), (None, "twice the same"),
                  (None, "only without an id"), (None, "only without an id")] + [(100 + i, f"{shared}\nnumber {i} of the rest") for i in range(300)]


def test_equals_plain_version(spark, tmp_path):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows()], "doc_id long, text string, at int, dropped string")
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_lines.documents_without_repeated_lines(spark, str(tmp_path)).collect()
    assert sorted(str(tuple(r)) for r in got) == expected(rows())


def test_threshold_and_empty_table(spark):
    frame = spark.createDataFrame([(i, "one line for all\n" + "one line for two" * (i < 2)) for i in range(3)], "doc_id long, text string")
    left = {r.doc_id: r.kept_text for r in repeated_lines.drop_repeated_lines(frame, documents=3).collect()}
    assert left == {0: "one line for all\none line for two", 1: "one line for two", 2: ""}
    assert repeated_lines.drop_repeated_lines(frame.limit(0)).count() == 0
