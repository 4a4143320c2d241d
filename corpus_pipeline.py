"""From raw documents to training data: five stages, each over all that the one before kept.

1. Documents in no clear language go.
2. Of each group of near-duplicates one document stays.
3. Documents that hold benchmark items go.
4. Personal data in the texts is replaced by its kind.
5. Texts are segmented into subword pieces.

Every stage is written as Parquet under ``spark.checkpoint.dir`` before the next
one reads it, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentflow.llm import decontaminate, language, personal_data, segmentation, similar_texts
from commentflow.session import work_dir
from commentflow.sources.tables import read_table


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.drop_unclear_language(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return similar_texts.keep_one_of_each(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact(docs)


def segment_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return segmentation.sample_pieces(docs, segmentation.default_model())


STAGES = [
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("personal_data", redact_personal_data),
    ("pieces", segment_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the segmented documents."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
