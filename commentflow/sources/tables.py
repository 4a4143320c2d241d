"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed record schema of the intake topic, as a stream source returns it.
TOPIC_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, msg_time timestamp, "
    "time_type int, msg_key binary, msg_value binary"
)
RECORD_KEY = ["topic", "partition_id", "msg_offset"]

# Columns of a binary file listing of the review corpus.
REVIEW_FILES_SCHEMA = "path string, modified_at timestamp, n_bytes bigint, content binary"
THREADS_SCHEMA = "thread_id bigint, base_url string, num_pages int, title string, listed_at timestamp"
THREAD_PAGES_SCHEMA = (
    "url string, thread_id bigint, page_num int, fetched_at timestamp, status int, html string"
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_files")


def threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "threads")


def thread_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "thread_pages")
