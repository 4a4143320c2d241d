"""Jobs with outputs: CSV snapshots, topics, the page store, quarantines, corpus publishing.

A topic is either a Kafka topic (``KafkaTopic``, needs the Spark Kafka connector)
or a folder of Parquet files with the topic's record schema (``FileTopic``),
which streams with the file source and suits tests and replays.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.operators import corpus, harvest
from commentflow.operators.scoring import with_envelope
from commentflow.sources.folders import read_folders
from commentflow.sources.tables import RECORD_KEY, TOPIC_SCHEMA

log = logging.getLogger(__name__)

REPORTED_ERRORS = 20  # kinds of failure named in the log, the most frequent ones

# Producer settings: request timeout 60 s, linger 1 s, batch 16 KiB.
PRODUCER_OPTIONS = {
    "kafka.request.timeout.ms": "60000",
    "kafka.linger.ms": "1000",
    "kafka.batch.size": "16384",
}


# -- CSV snapshot -----------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quoteAll": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv_snapshot(rows: DataFrame, path: str, column: str = "comment") -> None:
    """Overwrite a CSV snapshot with header ``comment`` and one value per row (no index)."""
    rows.select(column).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, column: str = "comment") -> DataFrame:
    """Read a snapshot back; values keep outer spaces, newlines and quotes, '' reads as null."""
    return (
        spark.read.schema(f"{column} string")
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .csv(path)
    )


# -- topics -------------------------------------------------------------------------


class FileTopic:
    """A topic kept as a folder of Parquet files in the topic record schema.

    Each publish adds a folder of files. Records have no offsets, as no broker
    deals them out. ``records_per_file`` bounds the records in one file, which
    with ``maxFilesPerTrigger`` bounds a stream batch.
    """

    def __init__(self, path: str, name: str = "comment-intake", records_per_file: int | None = None):
        self.path = path.rstrip("/")
        self.name = name
        self.records_per_file = records_per_file

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(self.path)

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        r = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return r.parquet(self.path)

    def publish(self, values: DataFrame, key_col: str | None = None, batch: int | None = None) -> None:
        """Add one record per row of ``values`` (a ``value`` binary column), keyless by default.

        Publishing the same ``batch`` again, as a retried stream batch does,
        replaces its records instead of adding them twice.
        """
        key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
        records = values.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("int").alias("partition_id"),
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.current_timestamp().alias("msg_time"),
            F.lit(1).alias("time_type"),
            key.alias("msg_key"),
            F.col("value").cast("binary").alias("msg_value"),
        )
        w = records.write.mode("errorifexists" if batch is None else "overwrite")
        if self.records_per_file:
            w = w.option("maxRecordsPerFile", str(self.records_per_file))
        w.parquet(f"{self.path}/" + (f"publish-{uuid.uuid4().hex}" if batch is None else f"batch-{batch}"))


def print_lines(lines: DataFrame) -> None:
    """Print the one column of ``lines`` on standard output.

    The lines are computed by all executors first and kept on their disks; one
    partition of them at a time comes to the driver.
    """
    kept = lines.persist(StorageLevel.DISK_ONLY)
    try:
        if kept.count():
            for (line,) in kept.toLocalIterator():
                print(line)
    finally:
        kept.unpersist()


class ConsoleTopic:
    """Prints messages on standard output instead of sending them, one partition at a time."""

    def publish(self, values: DataFrame, key_col: str | None = None, batch: int | None = None) -> None:
        print_lines(values.select(F.col("value").cast("string")))


class KafkaTopic:
    """A Kafka topic; needs ``org.apache.spark:spark-sql-kafka-0-10`` on the classpath.

    ``options`` go to readers and writers alike: a broker that demands a login
    and encryption takes its ``kafka.security.protocol``, ``kafka.sasl.*`` and
    ``kafka.ssl.*`` settings there. Producer settings go to writers alone.
    """

    def __init__(self, servers: str, name: str, options: dict | None = None):
        self.servers = servers
        self.name = name
        self.options = dict(options or {})

    def publish(self, values: DataFrame, key_col: str | None = None, batch: int | None = None) -> None:
        """Send one message per row; a retried ``batch`` is sent again, as brokers can't take messages back."""
        cols = [F.col("value").cast("binary").alias("value")]
        if key_col:
            cols.append(F.col(key_col).cast("binary").alias("key"))
        (
            values.select(*cols).write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.name)
            .options(**{**PRODUCER_OPTIONS, **self.options})
            .save()
        )

    def stream(self, spark: SparkSession, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
        r = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", starting_offsets)
            .options(**self.options)
        )
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return kafka_to_topic_schema(r.load())


def kafka_to_topic_schema(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the topic record schema."""
    return df.select(
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("time_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


# -- keyed stores -------------------------------------------------------------------


class KeyedTable:
    """A keyed table kept as one Parquet folder per batch; a key's row is that of its latest batch.

    Writing a batch again, as a retried stream batch does, replaces it, and no
    batch rewrites what others hold.
    """

    def __init__(self, path: str, key: list[str]):
        self.path = path.rstrip("/")
        self.key = key

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.dropDuplicates(self.key).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in [*self.key, "batch"]]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
        return latest.select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values])


class PageStore:
    """Every fetch of thread pages, added batch by batch; adding the same fetches again changes nothing."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def add(self, fetches: DataFrame) -> None:
        fetches.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest fetch of each URL, and how many there were."""
        return harvest.latest_page_fetch(spark.read.parquet(self.path).dropDuplicates(["url", "fetched_at"]))


# -- quarantine and publishing --------------------------------------------------------


def quarantine_bad_payloads(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine at ``path`` with unscorable records (raw bytes, reason); read it back."""
    env = with_envelope(messages.select(*RECORD_KEY, "msg_time", "msg_key", "msg_value"))
    bad = env.where(F.col("error").isNotNull()).select(
        *RECORD_KEY, "msg_time", "msg_key", "msg_value", F.col("error").alias("reason")
    ).distinct()
    bad.write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


def publish_corpus(
    files: DataFrame,
    root: str,
    csv_path: str,
    topic,
    quarantine_path: str | None = None,
    keep_extra: str = "",
) -> DataFrame:
    """Load, count, clean, snapshot and publish the corpus; return the published rows.

    Reports the number of files loaded and any missing class folder; with no
    file, nothing is written or sent. Files that are not valid UTF-8 go to the
    quarantine instead of the topic.
    """
    counts = corpus.corpus_count(files, root).first()
    log.info("loaded %d corpus files (%d neg, %d pos), %d quarantined",
             counts["n_files"], counts["n_neg"], counts["n_pos"], counts["n_quarantined"])
    corpus.report_missing_classes(counts)
    rows = corpus.publish_rows(corpus.scan_corpus(files, root), keep_extra)
    if not counts["n_files"]:
        log.warning("no corpus files found; nothing written or sent")
        return rows
    if quarantine_path:
        corpus.corpus_quarantine(files, root).write.mode("overwrite").parquet(quarantine_path)
    kept = store_and_publish(rows, f"{csv_path.rstrip('/')}-rows-{uuid.uuid4().hex[:8]}", topic)
    write_csv_snapshot(kept, csv_path)
    return kept


def load_corpus_folders(spark: SparkSession, root: str, classes: list[str], folder: str) -> DataFrame:
    """Load the labelled corpus from class folders of text files: ``label, file_name, text``.

    The files are stored as one table in ``folder`` first, so that many small
    files are opened once. Missing class folders are reported and skipped;
    files that are not valid UTF-8 go to ``folder/quarantine`` with their paths.
    """
    read_folders(spark, root, classes, corpus.SUFFIX).write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    corpus.corpus_quarantine(files, root, classes).write.parquet(f"{folder}/quarantine")
    return corpus.scan_corpus(files, root, classes).select("label", "file_name", "text")


def store_and_publish(rows: DataFrame, path: str, topic) -> DataFrame:
    """Store ``rows`` at ``path``, send the ``value`` of each to ``topic``, and return what was stored."""
    rows.write.parquet(path)
    kept = rows.sparkSession.read.parquet(path)
    topic.publish(kept.select("value"))
    return kept


def fetch_comments(urls: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """``url, pos, comment, value``: the comments of each distinct ``url`` of ``urls``, fetched once.

    ``fetch`` gets a table of distinct ``url`` and returns ``url, fetched_at,
    status, html, error`` for each (``sources.web``). All answers are stored in
    ``folder/pages`` before any page is parsed, and what was parsed in
    ``folder/comments``. A page that failed has no comments and stops nothing;
    failures are reported.
    """
    spark = urls.sparkSession
    fetch(urls.select("url").distinct()).write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    failed = pages.where(F.col("error").isNotNull()).groupBy("error").count()
    for row in failed.orderBy(F.desc("count")).limit(REPORTED_ERRORS).collect():
        log.warning("%d pages failed: %s", row["count"], row["error"])
    harvest.page_comments(pages.select("url", "html")).write.parquet(f"{folder}/comments")
    return spark.read.parquet(f"{folder}/comments")


def harvest_and_publish(threads: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str, topic) -> DataFrame:
    """Fetch the pages of listed threads, take the comments from them and send these to ``topic``.

    Pages and comments are fetched and stored by ``fetch_comments``. Returns
    ``thread_id, page_num, pos, comment, value``; threads that share a page
    have rows of their own.
    """
    urls = harvest.page_urls(threads).select("thread_id", "page_num", "url")
    rows = urls.join(fetch_comments(urls, fetch, folder), "url").select("thread_id", "page_num", "pos", "comment", "value")
    return store_and_publish(rows, f"{folder}/messages", topic)
