"""All stages of the corpus pipeline, one after another, over a small folder of odd documents."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tally.llm.frames import small_batches


def prose(k: int, n: int) -> str:
    return " ".join(f"w{(k * 7919 + i * i * 31) % 9973}" for i in range(n)) + "."


def test_stages_keep_clean_documents(spark, tmp_path):
    # Made-up documents: clean ones, a near copy, junk, an empty and a null one, a repeated row.
    passage = prose(99, 60)
    texts = [prose(k, 120) for k in range(20)]
    texts += [texts[0].replace("w7", "changed", 1), "| " * 80, "", None, f"{passage}\n{prose(31, 80)}", f"{passage}\n{prose(32, 80)}"]
    rows = [(k, t, "xx", f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[1], (None, prose(50, 90), None, None, None)], schema).write.parquet(f"{tmp_path}/documents.parquet")

    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "tokens" or docs.columns == columns
        if name == "repeated passages":
            cut = {r.doc_id: r.text for r in docs.collect()}
    good = {*range(20), 24, 25, None}
    assert counts["quality rules"] == good | {20}
    assert counts["near duplicates"] == counts["tokens"] == good
    assert passage in cut[24] and passage not in cut[25] and prose(32, 80) in cut[25]
    for r in docs.collect():
        assert r.decoded_sha256 == hashlib.sha256((cut[r.doc_id] or "").encode()).hexdigest()


def test_a_task_encodes_or_decodes(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    plan = corpus_pipeline.encoded_documents(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    decoding, between = plan.split("MapInArrow")[:2]
    assert "Exchange" not in decoding and "Exchange" in between


def test_small_batches_put_the_setting_back(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with small_batches(spark, 1000):
        sizes = spark.range(2000, numPartitions=1).mapInPandas(lambda parts: (p.assign(id=len(p))[:1] for p in parts), "id long")
        assert max(r.id for r in sizes.collect()) < 2000
    assert spark.conf.get(name) == before
