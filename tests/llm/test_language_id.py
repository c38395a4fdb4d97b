"""Held-out accuracy of language identification, and its answers for odd texts."""

import os

from flowsight.llm import language_id as li
from flowsight.llm.words import hash_limit
from helpers import data_root


def test_held_out_accuracy(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = li.document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    made_up = {"en": "the house and the old garden of this town", "de": "das Haus und der alte Garten dieser Stadt",
               "fr": "la maison et le vieux jardin de cette ville", "xx": "zzyx qwxz vvkq jjxq zzkw qqyx"}
    rows = [(i, f"{made_up[lang]} {i}", lang, 0.5) for i in range(60) for lang in made_up]
    rows += [(900, None, "en", 0.1), (901, "", None, 0.1), (902, "12 + 3 ²", "de", 0.1), (None, "Ж", None, None),
             (903, "the old house " * 20_000, None, 0.0), (903, "the old house", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = li.learn_languages(docs)
    got = docs.select("doc_id", "text", "lang", li.predicted_language(docs["text"], model).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang for r in got if r.lang and r.doc_id is not None and r.doc_id < 900)
    assert [r.p.lang_pred for r in got if r.doc_id in (900, 901, 902)] == ["und"] * 3
    assert {r.p.lang_pred for r in got if r.doc_id == 903} == {"en"}
    assert all(r.p.lang_pred != "und" for r in got if r.doc_id is None)
    kept = li.keep_languages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert {r.lang for r in li.keep_languages(docs, ["de", "fr"]).where("doc_id < 900").collect()} == {"de", "fr"}
    assert li.keep_languages(docs, score=1.1).count() == 0
    assert li.keep_languages(docs.limit(0)).count() == 0


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(li, "SAMPLE", 400)
    rows = [("a text with many copies", "en")] * 500 + [(f"text number {i}", "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(8)
    assert li.language_sample(docs).count() == 21


def test_sample_is_bounded_for_any_number_of_rows():
    assert hash_limit(1.0) == hash_limit(7.5) == 2**63 - 1 and hash_limit(0.0) == -2**63
    share = 1000 / 5e10  # of all hashes, so many are within the limit
    assert abs((hash_limit(share) + 2**63) / 2**64 / share - 1) < 1e-6
