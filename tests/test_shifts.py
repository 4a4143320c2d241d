from collections import defaultdict

from commentflow.operators.scoring import score_messages_narrow
from commentflow.plans.jobs import FileTopic
from commentflow.sources.tables import messages
from commentflow.streaming.shifts import source_shifts

HOUR = 3_600_000_000


def plain(rows, newest, window, min_positive, silence):
    """The changes of all sources by one loop over their sorted records; ``rows`` are ``(source, at, key, positive)``."""
    by_source, out = defaultdict(set), set()
    for source, at, key, positive in rows:
        by_source[source].add((at, key, positive))
    for source, records in by_source.items():
        low, run, last = False, [], None
        for at, key, positive in sorted(records):
            if last is not None and at - last > silence * HOUR:
                low, run = False, []
            last = at
            run.append(positive)
            n = sum(run[-window:])
            if len(run) >= window and (n < min_positive) != low:
                low = not low
                if at <= newest - 7 * HOUR:
                    out.add((*key, source, at, n, low))
    return out


def test_changes_equal_a_plain_loop_across_restarts(spark, small, tmp_path):
    table = messages(spark, small)
    columns = ["msg_time", "msg_key", "error", "prediction"]
    scored = score_messages_narrow(table, columns).selectExpr("*", "unix_micros(msg_time) at", "decode(msg_key, 'UTF-8') source").collect()
    rows = [(r["source"], r["at"], (r["topic"], r["partition_id"], r["msg_offset"]), r["prediction"] == 1) for r in scored if r["error"] is None]
    newest = max(r["at"] for r in scored)
    topic, out, checkpoint = (str(tmp_path / x) for x in ("topic", "out", "checkpoint"))
    # The second part begins before the first one ends: its first records are late, or replays.
    for part in ("msg_time < '2026-06-12 06:00:00'", "msg_time between '2026-06-12 00:00:00' and '2026-06-20'", "msg_time > '2026-06-20'"):
        table.where(part).write.mode("append").parquet(topic)
        source_shifts(FileTopic(topic).stream(spark), out, checkpoint, 4, 4).awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(out).selectExpr("topic", "partition_id", "msg_offset", "source", "unix_micros(msg_time)", "n_positive", "is_low").collect()]
    want = plain(rows, newest, 4, 4, 72)
    assert len(found) == len(set(found)) and set(found) == want
    assert {r[-1] for r in want} == {True, False} and None in {r[3] for r in want}
