"""Strict spans against the plain patterns in Python; what the model may add."""

import hashlib
import random
import re

from flowsight.llm import personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text or "")
                  if valid(kind, m.group()))


def made_up_rows():
    """Invented addresses and numbers; none belongs to anyone."""
    rng = random.Random(4)
    bits = ["a.b@c.d", "é", " ", "-", "+1 (555) 010-2345", "4111 1111 1111 1111", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8",
            "@", "x@y", "%", "mail: ", "00000000000000", "+", "7", "🙂", "\n", ".", "call 555 010 2345 ", "5500-0000-0000-0004"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randrange(1, 25)))) for i in range(300)]
    return rows + [(400, None), (401, ""), (402, "1 " * 30_000), (403, "a" * 100_000 + "@b.c"), (404, "+1" + " " * 50_000),
                   (405, "9" * 50_000 + ".1.1.1"), (None, "a@b.c"), (406, "a@b.c_d@e.f" * 300), (400, None)]


def test_strict_spans_equal_plain_patterns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "k", 1) for d, t in rows], "doc_id long, text string, kind string, start int")
    got = pd_.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [(s.start, s.rank, s.end) for s in r.base] == by_hand(r.text), r.text and r.text[:200]
        assert {(s.start, s.end, s.kind) for s in r.base} <= {(s.start, s.end, s.kind) for s in r.spans}
        assert all(r.text[s.start:s.end] == s.value for s in r.spans)
    assert pd_.find_personal_data(docs.limit(0)).count() == 0


def test_report_and_redaction(spark, tmp_path):
    rows = [(1, "Mail a@b.c or +1 (555) 010-2345."), (2, "nothing here"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pd_.document_personal_data(spark, str(tmp_path)).collect()}
    assert got[1].base_sha256 == hashlib.sha256(b"email:5:10,phone:14:31").hexdigest()
    assert (got[1].n_email, got[1].n_phone, got[1].n_ip, got[2].spans) == (1, 1, 0, "")
    assert {r.doc_id: r.text for r in pd_.redacted(docs).collect()} == {1: "Mail [email] or [phone].", 2: "nothing here", 3: ""}


def test_spelled_out_addresses_but_no_prose(spark):
    """Invented addresses and sentences; none belongs to anyone."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8)))
    rows = [(i, f"{word()} mail {word()}.{word()}@{word()}.example for {word()}") for i in range(400)]
    prose = [(1000 + i, f"They met {word()} at {word()}. {word().title()} {word()} looked at {word()}.{word()} and left") for i in range(400)]
    spelled = [(2000, "write to jane at example dot org today"), (2001, "contact jo.doe (at) example (dot) com")]
    docs = spark.createDataFrame(rows + prose + spelled, "doc_id long, text string")
    added = {r.doc_id: [s.value for s in r.spans if s not in r.base] for r in pd_.find_personal_data(docs).collect()}
    assert added[2000] == ["jane at example dot org"] and added[2001] == ["jo.doe (at) example (dot) com"]
    assert not any(found for doc_id, found in added.items() if doc_id < 2000)


def test_every_proposal_is_learnt_from(spark):
    """Invented addresses, each confirmed as written and spelled out, over more documents than a sample would hold."""
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('mail a', id, '@b.example') AS text")
    examples = pd_.judged_examples(docs)
    assert {r.label: r["sum(n)"] for r in examples.groupBy("label").sum("n").collect()} == {1.0: 120_000}
    assert examples.count() < 100
