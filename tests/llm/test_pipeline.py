"""The whole corpus pipeline on a small table made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_texts_and_takes_out_the_rest(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, passage = prose(30) + ".", prose(50)
    clean = {i: prose(90) for i in range(60)}
    toxic = {100 + i: prose(40) + " vileslur " + prose(10) for i in range(40)}
    rows = {**clean, **toxic, 200: clean[0], 201: clean[0] + " ", 202: prose(60) + " " + item + " " + prose(60),
            203: prose(40) + " " + passage, 204: passage + " " + prose(40), 205: None, 206: ""}
    docs = [(i, t, "en", "made up", len(t or ""), i) for i, t in rows.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans int"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in {**clean, **toxic}]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() == clean.keys() | {203, 204, 205}
    assert all(got[i].text == t for i, t in clean.items())
    assert passage not in got[203].text and got[203].text.split() == rows[203].split()[:40]
    assert list(got[205].ids) == [] and got[205].text == ""

    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
