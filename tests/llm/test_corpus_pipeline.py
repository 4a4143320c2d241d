import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, small, tmp_path):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    bench = spark.read.parquet(os.path.join(small, "benchmark.parquet"))
    text = docs.where("lang = 'en' and length(text) > 1500").orderBy("doc_id").first()["text"]
    item = bench.orderBy("item_id").first()["text"]
    made = [(-1, "12345 !!", "en", "x", 8), (-2, text + " the end", "en", "x", 9), (-3, text, "en", "x", 9), (-4, f"{text[:400]} {item}", "en", "x", 9), (900001, None, None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(made, docs.schema)).withColumn("score", F.lit("extra"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "pieces"]
    ids = {r["doc_id"] for r in out.select("doc_id").collect()}
    assert -3 in ids and not ids & {-1, -2, -4, 900001}
    assert len(ids) > 0.5 * docs.count()
    assert out.where(F.col("text").rlike("[a-z]@[a-z]|[0-9]@mail")).count() == 0


def test_no_documents(spark, small, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
