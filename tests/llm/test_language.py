import os
import random
from collections import Counter
from string import ascii_lowercase

from pyspark.sql import functions as F

from commentflow.llm.language import is_held_out, language_report, predict_languages, train_dictionaries


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    rows = language_report(spark, medium).join(docs, "doc_id").where("held_out").collect()
    right = Counter(r["lang"] == r["lang_pred"] for r in rows)
    assert right[True] > 0.97 * len(rows)
    assert sum(not r["accepted"] for r in rows) < 0.02 * len(rows)


def test_languages_not_learned(spark, medium, make_docs):
    """Vietnamese reviews, ten to a text, and words of random letters made up for the test."""
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    reviews = spark.read.parquet(os.path.join(medium, "review_files.parquet")).orderBy("path").limit(1000).collect()
    contents = [r["content"].decode("utf-8", "replace") for r in reviews]
    vietnamese = [" ".join(contents[i : i + 10]) for i in range(0, 1000, 10)]
    rng = random.Random(1)
    noise = [" ".join("".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(200)) for _ in range(100)]
    got = predict_languages(make_docs(vietnamese + noise), train_dictionaries(docs)).where("accepted").collect()
    assert len(got) <= 4


def test_odd_texts(spark, small, make_docs):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    dictionaries = train_dictionaries(docs)
    assert list(dictionaries) == sorted(dictionaries)
    texts = [None, "", "123 !!", "the and of that with " * 20000]
    got = predict_languages(make_docs(texts).withColumn("score", F.lit("clashes")), dictionaries)
    assert [tuple(r) for r in got.orderBy("doc_id").select("lang_pred", "accepted").collect()] == [("und", False)] * 3 + [("en", True)]
    assert got.where("false").count() == 0
    assert train_dictionaries(docs.where("false")) == {}
    assert {r["lang_pred"] for r in predict_languages(make_docs(["abc"]), {}).collect()} == {"und"}


def test_held_out_is_by_checksum(spark):
    import zlib

    rows = spark.range(50).select("id", is_held_out(F.col("id")).alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)
