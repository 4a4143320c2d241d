from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from commentflow.operators.records import dedup_replayed_messages, late_messages, offset_gaps, producer_retry_dedup
from commentflow.sources.tables import messages

KEY = ["topic", "partition_id", "msg_offset"]


def _distinct(path):
    pdf = pq.read_table(f"{path}/messages.parquet").to_pandas()
    return pdf, pdf.drop_duplicates(KEY)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_dedup_and_gaps(spark, tables_dir):
    pdf, d = _distinct(tables_dir)
    got = dedup_replayed_messages(messages(spark, tables_dir)).toPandas()
    assert len(got) == len(d)
    copies = pdf.groupby(KEY).size()
    assert {tuple(k): v for k, v in copies.items()} == {
        (r.topic, r.partition_id, r.msg_offset): r.n_copies for r in got.itertuples()}
    gaps = offset_gaps(messages(spark, tables_dir)).toPandas().set_index(["topic", "partition_id"])
    exp = d.groupby(["topic", "partition_id"]).msg_offset.agg(["count", "min", "max"])
    for k, r in exp.iterrows():
        g = gaps.loc[k]
        assert (g.n_records, g.min_offset, g.max_offset, g.n_missing) == (r["count"], r["min"], r["max"], r["max"] - r["min"] + 1 - r["count"])


def test_late_messages_brute_force(spark, tables_dir):
    _, d = _distinct(tables_dir)
    expected = {}
    for _, g in d.sort_values("msg_offset").groupby(["topic", "partition_id"]):
        prior = None
        for r in g.itertuples():
            if prior is not None and prior - r.msg_time > timedelta(hours=1):
                expected[(r.topic, r.partition_id, r.msg_offset)] = (prior - r.msg_time).total_seconds()
            prior = r.msg_time if prior is None else max(prior, r.msg_time)
    got = late_messages(messages(spark, tables_dir), chunk_size=64).collect()
    assert {(r.topic, r.partition_id, r.msg_offset): r.lateness_s for r in got} == pytest.approx(expected)


def test_producer_retry_brute_force(spark, tables_dir):
    _, d = _distinct(tables_dir)
    d = d.sort_values(["msg_time", "partition_id", "msg_offset"])
    last = {}
    keep = set()
    for r in d.itertuples():
        k = (r.topic, r.msg_key, r.msg_value)
        if r.msg_value is None:
            keep.add((r.topic, r.partition_id, r.msg_offset))
            continue
        prev = last.get(k)
        if prev is None or r.msg_time - prev > timedelta(seconds=60):
            keep.add((r.topic, r.partition_id, r.msg_offset))
        last[k] = r.msg_time
    got = producer_retry_dedup(messages(spark, tables_dir)).collect()
    assert {(r.topic, r.partition_id, r.msg_offset) for r in got} == keep
    assert len(got) == len(keep)
