"""Which documents of a small, made-up corpus survive each stage of the pipeline."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_that_survive_each_stage(spark, tmp_path):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 8))) for _ in range(3000)]
    good = lambda: " ".join(draw.choice(vocabulary) for _ in range(120)) + "."
    bad = lambda: "BUY NOW!!! $$$ " * draw.randint(20, 40)
    rows = [(k, good() if k % 4 else bad()) for k in range(400)]
    item = good()
    near = rows[2][1].split()
    near[60] = "changed"
    rows += [(1000, rows[1][1]), (1001, rows[1][1].replace(" ", "\n")), (1002, " ".join(near)), (1003, good() + " " + item)]
    rows = [(k, text, "en", "ab"[k % 2], len(text)) for k, text in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, gone = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns, left = docs.columns, {r[0] for r in rows}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        assert docs.columns == columns, name
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        gone.append(left - now)
        left = now
    assert gone == [{k for k in range(0, 400, 4)}, {1000, 1001}, {1002}, {1003}]
    mixed = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= left and all(r.document.doc_id == r.doc_id for r in mixed)
    words = {name: sum(len(r.document.text.split()) * r.copies for r in mixed if r.document.source == name) for name in "ab"}
    assert abs(words["b"] / words["a"] - 2) < 0.1
