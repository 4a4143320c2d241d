"""Removal of lines that other documents hold too.

Lines are exploded and compared by a 128-bit hash of their normalised form.
A line found in several documents stays in the one with the smallest id and
goes from all others; what is left is put together again by position.

Texts with no such line are never taken apart twice, and only hashes, ids and
positions are shuffled with lines. Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.columns import SPACES, ascii_lower
from commentflow.session import work_dir
from commentflow.sources.tables import read_table

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, body, at, h1, h2``: the lines long enough to compare, with their places from 1."""
    lines = docs.select("doc_id", "body", F.posexplode(_lines(F.col("text"))).alias("at", "line"))
    keys = lines.withColumn("line", ascii_lower(F.btrim("line", F.lit(SPACES))))
    return keys.where(F.length("line") >= min_chars).select(
        "doc_id", "body", (F.col("at") + 1).alias("at"), F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")
    )


def _without(text: Column, dropped: Column) -> Column:
    """The lines of a text that are not in a list of places, joined again."""
    # The one-element array binds the split lines to a name, so that they are split once.
    kept = lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(lines)), dropped), lambda at: F.element_at(lines, at)
    )
    return F.transform(F.array(_lines(text)), lambda lines: F.concat_ws("\n", kept(lines)))[0]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``docs (doc_id, text)``.

    A line counts by its form without ASCII white space at the ends and with
    A-Z lower-cased. Forms of at least ``min_chars`` characters found in
    ``min_documents`` documents or more stay in the document with the smallest
    id alone, as often as they stand there.

    Null and empty texts are one empty line and come out empty. Rows that share
    an id are one document; rows without an id are one more, which comes last.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")
    # Rows that share an id are told apart by their texts.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("body"))
    lines = _line_hashes(docs, min_chars)

    nameless = F.max(F.col("doc_id").isNull())
    if min_documents <= 2:  # no need to count: the smallest id differs from another
        holders, several = lines, (F.min("doc_id") < F.max("doc_id")) | (nameless & F.min("doc_id").isNotNull())
    else:
        holders, several = lines.select("h1", "h2", "doc_id").distinct(), F.count("doc_id") + nameless.cast("int") >= min_documents
    repeated = holders.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), several.alias("several"))
    # As tables, both have a known size, by which Spark chooses between broadcasting and shuffling.
    repeated.where("several").select("h1", "h2", "first").write.parquet(f"{folder}/repeated")
    (
        lines.join(spark.read.parquet(f"{folder}/repeated"), ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("id"), F.col("body").alias("own"))
        .agg(F.collect_set("at").alias("dropped"))
        .write.parquet(f"{folder}/dropped")
    )
    dropped = spark.read.parquet(f"{folder}/dropped")
    rows = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body") == F.col("own")), "left")
    return rows.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document other documents hold too, and a digest of what is left of it."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
