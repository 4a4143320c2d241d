"""Sources whose comments turn less positive, followed while the messages stream in.

Every source has a small state: its records that may still be overtaken by late
ones, whether its last records were positive, and whether it is low. Records are
judged in the order of their time once the watermark has passed them, so the
changes don't depend on the order or the batches in which records arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from commentflow.operators.analytics import source_of
from commentflow.session import ship_package
from commentflow.sources.tables import RECORD_KEY
from commentflow.streaming.jobs import score_records, use_rocksdb_state, write_files

CHANGES = "topic string, partition_id int, msg_offset bigint, source string, at bigint, n_positive int, is_low boolean"
# Waiting records as one array per column, then: the time up to which records were judged,
# the time of the last judged record, the last verdicts and the source's own state.
STATE = (
    "at array<bigint>, topic array<string>, partition_id array<int>, msg_offset array<bigint>, positive array<boolean>, "
    "judged_to bigint, last_at bigint, recent array<boolean>, is_low boolean"
)
WAITING = ["at", *RECORD_KEY, "positive"]
MICROS_PER_HOUR = 3_600_000_000


class SourceFollower:
    """Judges one source's records; the function that Spark calls with the source's state."""

    def __init__(self, window: int, min_positive: int, silence_hours: float) -> None:
        self.window, self.min_positive = window, min_positive
        self.silence = int(silence_hours * MICROS_PER_HOUR)

    def __call__(self, key: tuple[Any, ...], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, judged_to, last_at, recent, is_low = state.get if state.exists else (*[[] for _ in WAITING], None, None, [], False)
        waiting = set(zip(*columns))
        for frame in [] if state.hasTimedOut else frames:
            rows = zip(*(frame[c].tolist() for c in WAITING))
            waiting.update(r for r in rows if judged_to is None or r[0] > judged_to)  # others are replays, or too late
        watermark = state.getCurrentWatermarkMs()
        due_to = watermark * 1000
        due = sorted(r for r in waiting if r[0] <= due_to)
        recent, changes = list(recent), []
        for at, topic, partition_id, msg_offset, positive in due:
            if last_at is not None and at - last_at > self.silence:
                recent, is_low = [], False
            last_at = at
            recent = [*recent, positive][-self.window :]
            if len(recent) == self.window and (sum(recent) < self.min_positive) != is_low:
                is_low = not is_low
                changes.append((topic, partition_id, msg_offset, key[0], at, sum(recent), is_low))
        if changes:
            yield pd.DataFrame(changes, columns=["topic", "partition_id", "msg_offset", "source", "at", "n_positive", "is_low"])

        waiting = sorted(waiting.difference(due))
        if not waiting and (last_at is None or last_at + self.silence < due_to):
            if state.exists:
                state.remove()
            return
        columns = [list(c) for c in zip(*waiting)] or [[] for _ in WAITING]
        state.update((*columns, due_to, last_at, recent, is_low))
        wake = waiting[0][0] if waiting else last_at + self.silence
        state.setTimeoutTimestamp(max(wake // 1000, watermark + 1))


def source_shifts(stream: DataFrame, path: str, checkpoint: str, window: int = 20, min_positive: int = 18,
                  lateness: str = "7 hours", silence_hours: float = 72, backend=None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append a row to a JSON folder whenever a source turns low or recovers.

    A source is low while fewer than ``min_positive`` of its last ``window``
    scorable records are positive. After ``silence_hours`` without one it is
    forgotten and starts afresh. Records may come ``lateness`` behind the newest
    one; a change is reported when no such record can alter it any more.
    Replays change nothing; records without a key belong to the source null.
    """
    spark = stream.sparkSession
    ship_package(spark)
    use_rocksdb_state(spark)
    scored = score_records(stream.withWatermark("msg_time", lateness), backend, extra=["msg_time", "msg_key"])
    records = scored.where(F.col("error").isNull()).select(
        source_of().alias("source"), *RECORD_KEY, "msg_time",
        F.unix_micros("msg_time").alias("at"), (F.col("prediction") == 1).alias("positive"),
    )
    changes = records.groupBy("source").applyInPandasWithState(
        SourceFollower(window, min_positive, silence_hours), CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    shaped = changes.select(*RECORD_KEY, "source", F.timestamp_micros("at").alias("msg_time"), "n_positive", "is_low")
    return write_files(shaped, path, checkpoint, "parquet", trigger)
