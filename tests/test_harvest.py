from pathlib import Path

import pyarrow.parquet as pq

from commentflow.operators import harvest
from commentflow.plans.jobs import FileTopic


def test_page_urls(spark):
    t = spark.createDataFrame(
        [(1, "http://f.test/t/a", 2), (2, "http://f.test/t/b/", 1), (3, "http://f.test/t/c", 0),
         (4, "http://f.test/t/d", None), (5, "http://f.test/t/a", 1)],
        "thread_id bigint, base_url string, num_pages int",
    )
    got = sorted(tuple(r) for r in harvest.page_urls(t).select("thread_id", "page_num", "url").collect())
    assert got == [(1, 1, "http://f.test/t/a/page-1"), (1, 2, "http://f.test/t/a/page-2"),
                   (2, 1, "http://f.test/t/b//page-1"), (5, 1, "http://f.test/t/a/page-1")]


def test_funnel_law(spark, medium):
    f = harvest.harvest_funnel(spark.read.parquet(f"{medium}/threads.parquet"),
                               spark.read.parquet(f"{medium}/thread_pages.parquet"))
    kept = harvest.harvest_comments(spark.read.parquet(f"{medium}/threads.parquet"),
                                    spark.read.parquet(f"{medium}/thread_pages.parquet")).groupBy("thread_id").count()
    rows = f.join(kept, "thread_id", "left").collect()
    for r in rows:
        assert r.n_blocks == r.n_quoted + r.n_marker + r.n_too_long + r.n_kept
        assert r.n_kept == (r["count"] or 0)


THREADS = "thread_id bigint, base_url string, num_pages int"
RESPONSES = "url string, status int, location string, body binary"


def post(text):
    return f'<article><div itemprop="text">{text}</div></article>'.encode()
