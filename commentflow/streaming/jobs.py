"""Structured Streaming jobs over the intake topic and the corpus folders.

Every job takes a streaming DataFrame (from ``FileTopic.stream`` or
``KafkaTopic.stream``), a caller-given checkpoint location and a sink location,
and returns the started ``StreamingQuery``. Sinks are exactly-once: file sinks
commit through their metadata log, and ``foreachBatch`` sinks overwrite a
folder named by the batch id, so a retried batch rewrites the same output. Replays are removed with ``dropDuplicatesWithinWatermark`` on the
record key, whose state is bounded by the time since a record was first read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentflow.functions.scoring import DEFAULT_THRESHOLD
from commentflow.operators import corpus
from commentflow.operators.analytics import cleaned_comments, source_of
from commentflow.operators.scoring import SCORE_COLUMNS, with_envelope, with_scores
from commentflow.plans.jobs import KeyedTable, print_lines
from commentflow.sources.tables import RECORD_KEY

# How long a record's key is remembered after the record was first read. A replay
# that arrives later than this is taken for a new record; nothing else depends on it.
DEFAULT_RETENTION = "8 hours"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def drop_replays(stream: DataFrame, retention: str = DEFAULT_RETENTION) -> DataFrame:
    """One row per record key, however late the record is.

    Keys expire by the time they were first read, not by ``msg_time``, so a
    partition that lags hours behind the others loses no record.
    """
    seen = stream.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", retention)
    return seen.dropDuplicatesWithinWatermark(RECORD_KEY).drop("_read_at")


def score_records(stream: DataFrame, backend=None, threshold: float = DEFAULT_THRESHOLD,
                  extra: list[str] | None = None) -> DataFrame:
    """Score a (deduplicated) record stream: the score_batch columns plus ``extra``."""
    extra = extra or []
    base = stream.select(*RECORD_KEY, *extra, "msg_value")
    return with_scores(with_envelope(base), backend, threshold).select(*SCORE_COLUMNS, "text", *extra)


def write_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "json",
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a folder of ``fmt`` files (exactly-once file sink)."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


def score_stream(stream: DataFrame, path: str, checkpoint: str, backend=None,
                 threshold: float = DEFAULT_THRESHOLD, retention: str = DEFAULT_RETENTION,
                 trigger: dict | None = None) -> StreamingQuery:
    """Score every record of the topic once and append results to a JSON folder."""
    use_rocksdb_state(stream.sparkSession)
    scored = score_records(drop_replays(stream, retention), backend, threshold)
    return write_files(scored.select(*SCORE_COLUMNS), path, checkpoint, "json", trigger)


def extract_stream(stream: DataFrame, path: str, checkpoint: str, retention: str = DEFAULT_RETENTION,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append each record's envelope (``text``, ``error``) to a JSON folder, once per record."""
    use_rocksdb_state(stream.sparkSession)
    env = with_envelope(drop_replays(stream, retention).select(*RECORD_KEY, "msg_value"))
    return write_files(env.select(*RECORD_KEY, "text", "error"), path, checkpoint, "json", trigger)


def topic_mirror(stream: DataFrame, path: str, checkpoint: str, retention: str = DEFAULT_RETENTION,
                 trigger: dict | None = None) -> StreamingQuery:
    """Copy each record once, with its columns unchanged, to a Parquet folder."""
    use_rocksdb_state(stream.sparkSession)
    return write_files(drop_replays(stream, retention), path, checkpoint, "parquet", trigger)


def console_scores(stream: DataFrame, checkpoint: str, backend=None, retention: str = DEFAULT_RETENTION,
                   trigger: dict | None = None) -> StreamingQuery:
    """Print every row of each micro-batch of scored results to standard output, as a line of JSON with nothing cut."""
    use_rocksdb_state(stream.sparkSession)
    scored = score_records(drop_replays(stream, retention), backend).select(*SCORE_COLUMNS)

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        print_lines(batch.select(F.to_json(F.struct(*SCORE_COLUMNS), {"ignoreNullFields": "false"})))

    return _trigger(scored.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint), trigger).start()


def batch_tagged(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 columns: list[str] | None = None) -> StreamingQuery:
    """Write each micro-batch's rows with its ``batch_id`` to ``<path>/batch_id=<id>`` (overwritten on retry)."""
    cols = columns or RECORD_KEY

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*cols).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def first_batches(spark: SparkSession, path: str) -> DataFrame:
    """Each record that ``batch_tagged`` wrote to ``path``, once, with the ``batch_id`` that delivered it first.

    Replays are told apart here, over all batches at once, so that small
    batches don't each have to open and save the keys seen so far.
    """
    return spark.read.parquet(path).groupBy(*RECORD_KEY).agg(F.min(F.col("batch_id").cast("bigint")).alias("batch_id"))


def run_tagged(stream: DataFrame, path: str, checkpoint: str, run: int, trigger: dict | None = None) -> StreamingQuery:
    """Append the records read in this run, tagged with ``run``, to a JSON folder."""
    tagged = stream.select(*RECORD_KEY, F.lit(run).alias("run"))
    return write_files(tagged, path, checkpoint, "json", trigger)


def upsert_into(table: KeyedTable, columns: list[str] | None = None):
    """A ``foreachBatch`` function that writes each batch into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select(*columns) if columns else batch, batch_id)

    return write


def score_upsert(stream: DataFrame, table_path: str, checkpoint: str, backend=None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of scored records into a results table keyed by record.

    A record seen again (a replay or reprocessing) updates its row; with a
    deterministic model a repeated batch leaves the table unchanged.
    """
    scored = score_records(stream, backend).select(*SCORE_COLUMNS)
    table = KeyedTable(table_path, RECORD_KEY)
    w = scored.writeStream.foreachBatch(upsert_into(table)).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def window_counts(stream: DataFrame, table_path: str, checkpoint: str, window: str = "10 minutes",
                  retention: str = DEFAULT_RETENTION, backend=None, trigger: dict | None = None) -> StreamingQuery:
    """Ten-minute counts of records, errors and positives per topic by ``msg_time``.

    Windows never close, so late records always count; the state is one small
    row per topic and window. Updated windows are merged into a keyed table
    each batch, which holds the final counts.
    """
    use_rocksdb_state(stream.sparkSession)
    scored = score_records(drop_replays(stream, retention), backend, extra=["msg_time"])
    counts = (
        scored.groupBy("topic", F.window("msg_time", window))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("error").isNotNull()).alias("n_errors"),
            F.count_if(F.col("prediction") == 1).alias("n_positive"),
        )
        .select("topic", F.col("window.start").alias("window_start"), "n_records", "n_errors", "n_positive")
    )
    table = KeyedTable(table_path, ["topic", "window_start"])
    w = counts.writeStream.outputMode("update").foreachBatch(upsert_into(table)).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def closed_window_counts(stream: DataFrame, path: str, checkpoint: str, window: str = "10 minutes",
                         watermark: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Window counts emitted once, when the watermark closes each window; later records are dropped.

    Replays have the time of their record, so one that comes after the record
    was forgotten is late itself and counts nowhere.
    """
    use_rocksdb_state(stream.sparkSession)
    once = stream.withWatermark("msg_time", watermark).dropDuplicatesWithinWatermark(RECORD_KEY)
    env = with_envelope(once.select(*RECORD_KEY, "msg_time", "msg_value"))
    counts = (
        env.groupBy("topic", F.window("msg_time", window))
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("error").isNotNull()).alias("n_errors"))
        .select("topic", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "n_records", "n_errors")
    )
    return write_files(counts, path, checkpoint, "json", trigger)


def source_sentiment(stream: DataFrame, table_path: str, checkpoint: str, backend=None,
                     retention: str = DEFAULT_RETENTION, trigger: dict | None = None) -> StreamingQuery:
    """Running per-source totals; each batch merges the updated sources into a keyed table."""
    use_rocksdb_state(stream.sparkSession)
    scored = score_records(drop_replays(stream, retention), backend, extra=["msg_key"])
    ok = F.col("error").isNull()
    totals = scored.groupBy(source_of().alias("source")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(ok).alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.sum(F.when(ok, F.col("p1"))).alias("_sum_p1"),
    )
    shaped = totals.select(
        "source", "n_records", "n_scored", "n_positive",
        F.when(F.col("n_scored") > 0, F.col("n_positive") / F.col("n_scored")).alias("positive_share"),
        F.when(F.col("n_scored") > 0, F.col("_sum_p1") / F.col("n_scored")).alias("mean_p1"),
    )
    table = KeyedTable(table_path, ["source"])
    w = shaped.writeStream.outputMode("update").foreachBatch(upsert_into(table)).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def new_comment_alerts(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit each cleaned comment the first time it is seen; the seen set lives in state."""
    use_rocksdb_state(stream.sparkSession)
    env = with_envelope(stream.select(*RECORD_KEY, "msg_time", "msg_value"))
    firsts = cleaned_comments(env).select("norm", *RECORD_KEY).dropDuplicates(["norm"])
    return write_files(firsts, path, checkpoint, "json", trigger)


def incremental_publish(files: DataFrame, root: str, out_path: str, checkpoint: str, topic=None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Clean and publish corpus files as they arrive.

    ``files`` is a stream with the binary-file columns. Each batch writes its
    published rows to ``<out_path>/published/batch_id=<id>``, its quarantined
    files to ``<out_path>/quarantine/batch_id=<id>`` and, when ``topic`` is
    given, its messages to the topic under the batch's number. The file source's checkpoint records
    which files were processed, so a restart sends no file twice.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = corpus.publish_rows(corpus.scan_corpus(batch, root))
        rows.write.mode("overwrite").parquet(f"{out_path}/published/batch_id={batch_id}")
        corpus.corpus_quarantine(batch, root).write.mode("overwrite").parquet(
            f"{out_path}/quarantine/batch_id={batch_id}"
        )
        if topic is not None:
            sent = batch.sparkSession.read.parquet(f"{out_path}/published/batch_id={batch_id}")
            topic.publish(sent.select("value"), batch=batch_id)

    w = files.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger).start()


def read_published(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/published").drop("batch_id")
