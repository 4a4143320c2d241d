"""Batch jobs over a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame; jobs that also write (snapshots,
quarantines, topics, models) write under the session's checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.functions.messages import (
    payload_decode,
    payload_is_valid_utf8,
    result_encode,
    result_parse,
)
from commentflow.functions.scoring import encode_tokens, softmax2, threshold_label
from commentflow.functions.text import clean_text, contains_word, n_chars, strip_text, words
from commentflow.operators import analytics, batching, campaigns, corpus, drift, harvest, learning, records, tones
from commentflow.operators.backends import FailingModel, StandInModel
from commentflow.operators.scoring import (
    SCORE_COLUMNS,
    distinct_records,
    score_messages,
    score_messages_narrow,
    with_envelope,
    with_scores,
)
from commentflow.plans import jobs
from commentflow.session import work_dir
from commentflow.sources import tables
from commentflow.sources.tables import RECORD_KEY

log = logging.getLogger(__name__)

# -- intake records -------------------------------------------------------------


def _extracted(spark, tables_dir, extra=("msg_time", "msg_key")) -> DataFrame:
    """Distinct records with envelope columns, computed before the dedup shuffle."""
    m = tables.messages(spark, tables_dir)
    env = with_envelope(m.select(*RECORD_KEY, *extra, "msg_value"))
    return env.select(*RECORD_KEY, *extra, "text", "error", "is_json").distinct()


def _scored_narrow(spark, tables_dir, backend=None) -> DataFrame:
    m = tables.messages(spark, tables_dir)
    return score_messages_narrow(m, ["msg_time", "msg_key", "text", "error", "prediction", "p1"], backend)


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored intake record with the stand-in model at threshold 0.3."""
    return score_messages(tables.messages(spark, tables_dir)).select(*SCORE_COLUMNS)


def payload_decode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = distinct_records(tables.messages(spark, tables_dir), [*RECORD_KEY, "msg_value"])
    return m.select(*RECORD_KEY, payload_decode("msg_value").alias("value"),
                    payload_is_valid_utf8("msg_value").alias("valid_utf8"))


def envelope_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _extracted(spark, tables_dir, extra=()).select(*RECORD_KEY, "text", "error")


def input_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _extracted(spark, tables_dir, extra=())
    return e.select(*RECORD_KEY, F.col("error").isNull().alias("scorable"), "error")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = _extracted(spark, tables_dir, extra=()).where(F.col("text").isNotNull())
    enc = encode_tokens(F.col("text"))
    return e.select(*RECORD_KEY, enc["input_ids"].alias("input_ids"),
                    enc["attention_mask"].alias("attention_mask"), enc["n_tokens"].alias("n_tokens"))


def _scores(spark, tables_dir, backend=None) -> DataFrame:
    m = tables.messages(spark, tables_dir)
    s = score_messages_narrow(m, ["text", "error", "logit0", "logit1", "p0", "p1", "prediction"], backend)
    return s


def classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scores(spark, tables_dir).where(F.col("text").isNotNull())
    return s.select(*RECORD_KEY, (F.col("logit1") * 16).cast("int").alias("s"), "logit0", "logit1")


def softmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scores(spark, tables_dir).where(F.col("text").isNotNull())
    p = softmax2("logit0", "logit1")
    return s.select(*RECORD_KEY, p["p0"].alias("p0"), p["p1"].alias("p1"))


def threshold_label_query(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    s = _scores(spark, tables_dir).where(F.col("text").isNotNull())
    return s.select(*RECORD_KEY, "p1", threshold_label("p1", threshold).alias("prediction"))


def result_encode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _scores(spark, tables_dir)
    return s.select(*RECORD_KEY, result_encode("prediction", "p0", "p1", "error").alias("result"))


def result_parse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = result_encode_query(spark, tables_dir)
    parsed = result_parse("result")
    return r.select(*RECORD_KEY, parsed["prediction"].alias("prediction"), parsed["probabilities"].alias("probabilities"))


def result_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compatibility output row: decoded payload, float label, probabilities as JSON text."""
    s = score_messages(tables.messages(spark, tables_dir))
    parsed = result_parse(result_encode("prediction", "p0", "p1", "error"))
    return s.select(*RECORD_KEY, "value", parsed["prediction"].alias("prediction"),
                    parsed["probabilities"].alias("probabilities"))


def isolate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with a model that fails on texts holding U+FFFD; only those rows become errors."""
    s = score_messages(tables.messages(spark, tables_dir), backend=FailingModel())
    return s.select(*RECORD_KEY, "prediction", "p1", "error")


def dedup_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.dedup_replayed_messages(tables.messages(spark, tables_dir))


def producer_retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.producer_retry_dedup(tables.messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.late_messages(tables.messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.offset_gaps(tables.messages(spark, tables_dir))


def payload_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payload_error_counts(_extracted(spark, tables_dir, extra=("msg_time",)))


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write unscorable records with raw bytes and reason to a quarantine table, read it back."""
    path = work_dir(spark, "quarantine")
    return jobs.quarantine_bad_payloads(tables.messages(spark, tables_dir), path)


def sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_by_source(_scored_narrow(spark, tables_dir))


def sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sentiment_hourly(_scored_narrow(spark, tables_dir))


def rolling_sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_sentiment_by_source(_scored_narrow(spark, tables_dir))


def heavy_hitter_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.heavy_hitter_comments(_extracted(spark, tables_dir, extra=("msg_key",)))


def first_seen_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each cleaned comment was first sent; texts are cleaned before replays are dropped."""
    env = with_envelope(tables.messages(spark, tables_dir).select(*RECORD_KEY, "msg_time", "msg_value"))
    return analytics.first_seen_comments(analytics.cleaned_comments(env).distinct())


def approx_distinct_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_comments(_extracted(spark, tables_dir))


def approx_top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = distinct_records(tables.messages(spark, tables_dir), [*RECORD_KEY, "msg_key"])
    return analytics.approx_top_sources(m)


def sampled_sentiment_share(spark: SparkSession, tables_dir: str, rate: float = 0.01, seed: int = 17) -> DataFrame:
    """Daily positive share from a 1% Bernoulli sample; sampling comes before the dedup and scoring."""
    m = tables.messages(spark, tables_dir).where(analytics.hash_sample(rate, seed))
    s = score_messages_narrow(m, ["msg_time", "text", "prediction"])
    return analytics.sampled_sentiment_share(s)


def borderline_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.borderline_comments(_scores(spark, tables_dir))


# -- corpus ---------------------------------------------------------------------


# Where the listed review files lie; their class folders are directly inside.
REVIEWS_ROOT = "file:/data/reviews"


def _files(spark, tables_dir):
    return tables.review_files(spark, tables_dir)


def _corpus(spark, tables_dir) -> DataFrame:
    files = _files(spark, tables_dir)
    return corpus.scan_corpus(files, REVIEWS_ROOT)


def _published(spark, tables_dir) -> DataFrame:
    return corpus.publish_rows(_corpus(spark, tables_dir))


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus; files that are not valid UTF-8 go to a quarantine table instead."""
    files = _files(spark, tables_dir)
    corpus.report_missing_classes(corpus.corpus_count(files, REVIEWS_ROOT).first())
    corpus.corpus_quarantine(files, REVIEWS_ROOT).write.parquet(f"{work_dir(spark, 'scan')}/quarantine")
    return _corpus(spark, tables_dir).select("path", "label", "file_name", "text")


def corpus_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    return corpus.corpus_count(files, REVIEWS_ROOT)


def strip_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corpus(spark, tables_dir).select("path", "raw", "text")


def clean_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _corpus(spark, tables_dir).select("path", clean_text(F.col("text")).alias("cleaned"))


def message_encode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir).select("path", "comment", "value")


def publish_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the publish job (count, guard, CSV snapshot, topic, quarantine) and return its rows."""
    out = work_dir(spark, "publish")
    return jobs.publish_corpus(
        _files(spark, tables_dir),
        root=REVIEWS_ROOT,
        csv_path=f"{out}/snapshot",
        topic=jobs.FileTopic(f"{out}/topic"),
        quarantine_path=f"{out}/quarantine",
    )


def csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned comments as a CSV snapshot (twice, to show overwrite) and read it back."""
    path = f"{work_dir(spark, 'snapshot')}/comments"
    rows = _published(spark, tables_dir)
    jobs.write_csv_snapshot(rows, path)
    jobs.write_csv_snapshot(rows, path)
    return jobs.read_csv_snapshot(spark, path)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send one keyless message per cleaned comment to a topic and read the topic back."""
    topic = jobs.FileTopic(work_dir(spark, "topic"))
    topic.publish(_published(spark, tables_dir).select("value"))
    return topic.read(spark).select("msg_key", "msg_value")


def corpus_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every corpus file's published message with the stand-in model."""
    p = _published(spark, tables_dir)
    scored = with_scores(with_envelope(p.select("path", "label", F.col("value").alias("msg_value"))))
    return scored.select("path", "label", "prediction", "p1", "error")


def _corpus_scores(spark, tables_dir) -> DataFrame:
    p = _published(spark, tables_dir)
    scored = with_scores(with_envelope(p.select("path", "label", F.col("value").alias("msg_value"))))
    return scored.select("path", "label", "prediction", "p1", "logit1", "error")


def corpus_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.corpus_duplicate_texts(_published(spark, tables_dir))


def whitelist_loss_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.whitelist_loss_stats(_corpus(spark, tables_dir))


def comment_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.comment_length_stats(_published(spark, tables_dir))


def comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.comment_length_quantiles(_published(spark, tables_dir))


def top_words_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.top_words_by_label(_published(spark, tables_dir))


def near_duplicate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.near_duplicate_comments(_published(spark, tables_dir))


def corpus_replay_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.corpus_replay_matches(_published(spark, tables_dir), _extracted(spark, tables_dir, ("msg_time",)))


def evaluate_on_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.evaluate_on_corpus(_corpus_scores(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.threshold_sweep(_corpus_scores(spark, tables_dir))


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.calibrate_scores(_corpus_scores(spark, tables_dir))


def train_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on files whose number mod 5 is not 0, save the model, predict the others."""
    model_path = f"{work_dir(spark, 'model')}/classifier"
    return learning.held_out_predictions(_published(spark, tables_dir), model_path)


def cross_validate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.cross_validate(_published(spark, tables_dir))


def label_noise_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.label_noise_candidates(_published(spark, tables_dir))


def score_messages_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score intake records with the classifier trained on the whole corpus (saved, then loaded)."""
    from pyspark.ml import PipelineModel

    model_path = f"{work_dir(spark, 'model')}/classifier"
    learning.fit_classifier(_published(spark, tables_dir), model_path)
    model = PipelineModel.load(model_path)
    e = _extracted(spark, tables_dir, extra=())
    return learning.score_texts_trained(model, e).select(*RECORD_KEY, "text", "error", "p_pos", "prediction")


# -- forum ----------------------------------------------------------------------


def _threads(spark, tables_dir):
    return tables.threads(spark, tables_dir)


def _pages(spark, tables_dir):
    return tables.thread_pages(spark, tables_dir)


def page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest.page_urls(_threads(spark, tables_dir)).select("thread_id", "page_num", "url")


def html_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir).where(F.col("html").isNotNull()).select("url", "fetched_at", "html")
    return harvest.html_comments(pages)


def drop_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_comments(spark, tables_dir).where(~F.col("in_quote")).drop("in_quote")


def drop_marker_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = html_comments(spark, tables_dir)
    return b.where(~contains_word("text", harvest.MARKER_WORD)).drop("in_quote")


def max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = html_comments(spark, tables_dir).withColumn("n_chars", n_chars("text").cast("int"))
    return b.where(F.col("n_chars") <= harvest.MAX_CHARS).drop("in_quote")


def _harvested(spark, tables_dir) -> DataFrame:
    return harvest.harvest_comments(_threads(spark, tables_dir), _pages(spark, tables_dir))


def harvest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the comments from the stored thread pages and send each to a topic."""
    out = work_dir(spark, "harvest")
    return jobs.store_and_publish(_harvested(spark, tables_dir), f"{out}/messages", jobs.FileTopic(f"{out}/topic"))


def harvest_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = _harvested(spark, tables_dir)
    scored = with_scores(with_envelope(h.withColumnRenamed("value", "msg_value")))
    return scored.select("thread_id", "page_num", "pos", "comment", "prediction", "p1", "error")


def harvest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest.harvest_funnel(_threads(spark, tables_dir), _pages(spark, tables_dir))


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add all fetches to a page store and read the latest of each page back."""
    store = jobs.PageStore(work_dir(spark, "pages"))
    store.add(_pages(spark, tables_dir))
    return store.read(spark)


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest.missing_pages(_threads(spark, tables_dir), _pages(spark, tables_dir))


def crawl_thread_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return harvest.crawl_thread_pages(_threads(spark, tables_dir), _pages(spark, tables_dir))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus texts and kept forum blocks (before cleaning) in one table, duplicates kept."""
    c = _corpus(spark, tables_dir).select(F.lit("corpus").alias("source"), F.col("path").alias("ref"), "text")
    kept = harvest.kept_blocks(harvest.harvest_blocks(_threads(spark, tables_dir), _pages(spark, tables_dir)))
    ref = F.concat_ws(":", F.col("thread_id").cast("string"), F.col("page_num").cast("string"), F.col("pos").cast("string"))
    f = kept.select(F.lit("forum").alias("source"), ref.alias("ref"), "text")
    return c.unionByName(f)


# -- words ----------------------------------------------------------------------


def intake_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each day's intake comments are from those of the corpus."""
    e = _extracted(spark, tables_dir, extra=("msg_time",)).where(F.col("text").isNotNull())
    intake = e.select(F.to_date("msg_time").alias("day"), clean_text(strip_text("text")).alias("comment"))
    return drift.word_drift(intake, _published(spark, tables_dir).select("comment"))


def restore_tones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give held-out corpus comments their marks back, by what the other comments teach."""
    folder = work_dir(spark, "tones")
    comments = learning.labelled_comments(_published(spark, tables_dir)).where(F.col("file_number").isNotNull())
    held_out = comments.where(learning.fold_of() == 0).select("path", "comment")
    tones.learn_tones(comments.where(learning.fold_of() != 0), folder)
    restored = tones.restore_tones(spark, held_out, folder, "path")
    right = F.zip_with(F.split("restored", " "), words(F.lower(F.col("comment"))), lambda a, b: a == b)
    n_right = F.size(F.filter(right, lambda same: F.coalesce(same, F.lit(False)))).cast("bigint")
    n_words = F.size(words("comment")).cast("bigint")
    restored.join(held_out, "path").select("path", "restored", "log_weight", n_words.alias("n_words"), n_right.alias("n_right")).write.parquet(f"{folder}/restored")
    rows = spark.read.parquet(f"{folder}/restored")
    simple = tones.right_by_frequency(spark, held_out, folder)
    n, right = rows.agg(F.sum("n_words"), F.sum("n_right")).first()
    log.warning("restored %d of %d words rightly; %d by the most frequent form of each", right or 0, n or 0, simple)
    return rows


def batch_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the intake comments in batches of similar length."""
    folder = work_dir(spark, "batches")
    texts = _extracted(spark, tables_dir, extra=()).where(F.col("text").isNotNull()).select(*RECORD_KEY, "text")
    scored = batching.score_by_length(texts, StandInModel()).select(*RECORD_KEY, "batch", "n_tokens", "logit1")
    scored.write.parquet(folder)
    scored = spark.read.parquet(folder)
    log.warning("%.1f %% of all batches is padding", 100 * batching.padding_share(scored))
    return scored


def entry_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: which corpus files score positive, and with what probability."""
    return corpus_score(spark, tables_dir)

