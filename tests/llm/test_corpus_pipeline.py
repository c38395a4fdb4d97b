"""The stages in order over small invented documents."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("aeiounrst") for _ in range(5)) for _ in range(n))
    clean = [(i, text(80), "en", "src", 1, i) for i in range(30)]
    passage = text(30)
    near = clean[3][1].split()
    near[40] = "changed"
    odd = [(100, clean[3][1].replace(" ", "\n"), "en", "src", 1, 0), (101, " ".join(near), "en", None, None, 0),
           (102, text(20) + " " + passage, "en", "src", 1, 0), (103, None, "en", "src", 1, 0), (104, "1 2 3", None, "src", 1, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _id long"  # a name that the stages use
    spark.createDataFrame(clean + odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), schema)
        left.append(docs.count())
    assert left == [33, 32, 31, 30]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(30))
