import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from commentflow.operators import analytics
from commentflow.plans import queries

KEY = ["topic", "partition_id", "msg_offset"]


def test_sentiment_by_source_matches_scores(spark, medium):
    scored = queries.score_batch(spark, medium)
    keys = spark.read.parquet(f"{medium}/messages.parquet").select(*KEY, "msg_key").distinct()
    pdf = scored.join(keys, KEY).toPandas()
    pdf["source"] = pdf.msg_key.map(lambda k: None if k is None else bytes(k).decode())
    got = {r.source: r for r in queries.sentiment_by_source(spark, medium).collect()}
    assert len(got) == pdf.source.nunique(dropna=False)
    for src, g in pdf.groupby(pdf.source.fillna(""), dropna=False):
        r = got[src or None]
        ok = g[g.error.isna()]
        assert (r.n_records, r.n_scored, r.n_positive) == (len(g), len(ok), int((ok.prediction == 1).sum()))
        if len(ok):
            assert math.isclose(r.mean_p1, ok.p1.mean(), rel_tol=1e-9)


def test_top_sources_within_bound(spark, medium):
    m = pq.read_table(f"{medium}/messages.parquet").to_pandas().drop_duplicates(KEY)
    m = m[m.msg_key.notna()]
    exact = m.msg_key.map(bytes).map(bytes.decode).value_counts()
    n = len(m)
    df = spark.read.parquet(f"{medium}/messages.parquet").select(*KEY, "msg_key").distinct()
    got = analytics.approx_top_sources(df, capacity=50).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.n_est - exact[r.source]) <= n / 51
    tenth = exact.iloc[9]
    must = set(exact[exact > tenth + 2 * n / 51].index)
    assert must <= {r.source for r in got}
    assert got[0].source == exact.index[0]


def test_approx_distinct_within_error(spark, medium):
    est = queries.approx_distinct_comments(spark, medium)
    e = queries._extracted(spark, medium).where(F.col("text").isNotNull())
    exact = e.groupBy(F.col("msg_key").cast("string").alias("source"), F.to_date("msg_time").alias("day")).agg(
        F.count_distinct("text").alias("x"))
    got = {(r.source, r.day): r.n_distinct_est for r in est.collect()}
    want = {(r.source, r.day): r.x for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, x in want.items():
        assert abs(got[k] - x) <= max(2 if x < 40 else 0, 0.05 * x)


def test_sample_within_bound(spark, medium):
    s = queries.sampled_sentiment_share(spark, medium, rate=0.2)
    full = queries._scored_narrow(spark, medium).where(F.col("text").isNotNull()).groupBy(
        F.to_date("msg_time").alias("day")).agg(F.avg((F.col("prediction") == 1).cast("double")).alias("p"))
    for r in s.join(full, "day").collect():
        assert abs(r.share_est - r.p) <= 2 / np.sqrt(r.n_sampled)
