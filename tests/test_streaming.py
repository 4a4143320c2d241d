import json
import time

from commentflow.functions.text import DELETED_CLASS
from commentflow.operators.scoring import score_messages
from commentflow.plans.jobs import FileTopic, KeyedTable
from commentflow.sources.tables import RECORD_KEY, messages
from commentflow.streaming import jobs as sj

SCHEMA = "topic string, partition_id int, msg_offset bigint, value string, prediction int, p1 double, error string"


def _stage(spark, src, folder, part):
    """Append a slice of the stored topic to a topic folder (one write per arrival)."""
    src.where(part).write.mode("append").parquet(folder)
    time.sleep(1.1)


def test_stream_equals_batch_across_restart(spark, small, tmp_path):
    m = messages(spark, small)
    topic = str(tmp_path / "topic")
    first = "msg_time < timestamp'2026-06-15 00:00:00'"
    _stage(spark, m, topic, first)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sj.score_stream(FileTopic(topic).stream(spark), out, ck).awaitTermination()
    _stage(spark, m, topic, f"not ({first})")
    sj.score_stream(FileTopic(topic).stream(spark), out, ck).awaitTermination()
    streamed = spark.read.schema(SCHEMA).json(out)
    batch = score_messages(m).select(*SCHEMA.replace(",", "").split()[0::2])
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_keyed_table_keeps_the_latest_batch(spark, tmp_path):
    rows = lambda *x: spark.createDataFrame(list(x), "k int, v string")
    table = KeyedTable(str(tmp_path / "t"), ["k"])
    for batch, new in enumerate([rows((1, "a"), (2, "b"), (None, "c")), rows((2, "d"), (2, "d")), rows((3, None))]):
        table.write(new, batch)
    for _ in range(2):  # a batch written again changes nothing
        assert sorted(map(tuple, table.read(spark).collect()), key=str) == [(1, "a"), (2, "d"), (3, None), (None, "c")]
        table.write(rows((2, "d")), 1)


def test_file_topic_publish_round_trip(spark, small, tmp_path):
    vals = messages(spark, small).where("msg_value is not null").select("msg_value").withColumnRenamed("msg_value", "value")
    topic = FileTopic(str(tmp_path / "topic"))
    topic.publish(vals)
    topic.publish(vals.limit(5))
    back = topic.read(spark)
    assert back.count() == vals.count() + 5
    assert back.where("msg_key is not null").count() == 0
    for _ in range(2):  # a batch sent again counts once
        topic.publish(vals.limit(3), batch=7)
        assert topic.read(spark).count() == vals.count() + 8


def test_lagging_partition_loses_nothing(spark, tmp_path):
    """One partition is read 12 hours of message time behind the other, across a restart and with a replay."""
    row = "'t' topic, {p} partition_id, id msg_offset, timestamp'2026-06-02 {h}:00:00' msg_time, 0 time_type, binary('k') msg_key, binary('hi') msg_value"
    topic, out, ck = (str(tmp_path / x) for x in ("topic", "out", "ck"))
    ahead = spark.range(10).selectExpr(*row.format(p="int(0)", h=20).split(", "))
    behind = spark.range(10).selectExpr(*row.format(p="int(1)", h="08").split(", "))
    for part in (ahead, behind.unionByName(ahead.limit(3))):
        _stage(spark, part, topic, "true")
        sj.topic_mirror(FileTopic(topic).stream(spark), out, ck).awaitTermination()
    rows = spark.read.parquet(out).groupBy("partition_id").count().collect()
    assert {r["partition_id"]: r["count"] for r in rows} == {0: 10, 1: 10}


def test_console_shows_every_record_in_full(spark, small, tmp_path, capfd):
    m = messages(spark, small)
    m.write.parquet(str(tmp_path / "topic"))
    sj.console_scores(FileTopic(str(tmp_path / "topic")).stream(spark), str(tmp_path / "ck")).awaitTermination()
    lines = capfd.readouterr().out.splitlines()
    shown = [json.loads(x) for x in lines if x.startswith("{")]
    records = score_messages(m).select("msg_offset", "value", "error").collect()
    assert sorted((r["msg_offset"], r["value"] or "", r["error"] or "") for r in shown) == sorted((o, v or "", e or "") for o, v, e in records)


def test_alerts_clean_each_comment_once(spark, small, tmp_path):
    topic = str(tmp_path / "topic")
    messages(spark, small).write.parquet(topic)
    q = sj.new_comment_alerts(FileTopic(topic).stream(spark), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert q._jsq.explainInternal(False).count(DELETED_CLASS) == 1
    alerts = spark.read.json(str(tmp_path / "out"))
    assert alerts.count() == alerts.select("norm").distinct().count() > 0


def test_records_keep_the_batch_that_delivered_them_first(spark, tmp_path):
    row = "'t' topic, 0 partition_id, id msg_offset, timestamp'2026-06-02 08:00:00' msg_time, 0 time_type, binary('k') msg_key, binary('hi') msg_value"
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for start, stop in [(0, 5), (3, 8), (7, 10)]:  # the first records of a batch repeat the last ones of the batch before
        _stage(spark, spark.range(start, stop, 1, 1).selectExpr(*row.split(", ")), topic, "true")
    sj.batch_tagged(FileTopic(topic).stream(spark, max_files_per_trigger=1), out, str(tmp_path / "ck")).awaitTermination()
    got = {r["msg_offset"]: r["batch_id"] for r in sj.first_batches(spark, out).collect()}
    assert got == {**dict.fromkeys(range(5), 0), **dict.fromkeys(range(5, 8), 1), 8: 2, 9: 2}
