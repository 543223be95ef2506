"""The whole corpus pipeline over a few made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(4)
    english, german = (["the", "and", "of", "that", "with", "this"], ["der", "und", "nicht", "ein", "auch", "wird"])

    def prose(words, n=60):
        return " ".join(draw.choice(words) + draw.choice("abcdefgh") * draw.randrange(3) for _ in range(n))

    clean = [(i, prose(english if i % 2 else german), "en" if i % 2 else "de") for i in range(30)]
    passage = prose(english, 30)
    others = [(100, clean[3][1], "en"), (101, "Ελληνικά κείμενα", None), (102, "12 34", None), (103, f"{prose(english)} {passage}", "en"), (104, f"{prose(german)} 4111 1111 1111 1111", None)]
    spark.createDataFrame(clean + others, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(30), 104}

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    named = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, scratch).collect()}
    assert named[104] == "de" and not {101, 102} & named.keys()
    assert "4111" not in corpus_pipeline.pseudonymise(spark, docs.where("doc_id = 104"), scratch).first().text
