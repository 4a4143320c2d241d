"""Forum harvest: thread pages, the fetch used per page, comment blocks and their filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.messages import message_encode
from commentflow.functions.text import clean_text, contains_word, n_chars
from commentflow.operators.html import comment_blocks, page_links

MARKER_WORD = "said"
MAX_CHARS = 250
PAGE_KEY = ["thread_id", "page_num"]


def page_urls(threads: DataFrame) -> DataFrame:
    """``thread_id, page_num, url`` for pages 1..num_pages; none when num_pages is null or < 1."""
    return (
        threads.where(F.col("num_pages") >= 1)
        .select(
            "thread_id",
            "base_url",
            F.explode(F.sequence(F.lit(1), F.col("num_pages"))).alias("page_num"),
        )
        .select(
            "thread_id",
            F.col("page_num").cast("int").alias("page_num"),
            F.concat(F.col("base_url"), F.lit("/page-"), F.col("page_num").cast("string")).alias("url"),
            "base_url",
        )
    )


def latest_fetch(thread_pages: DataFrame, key: list[str] = PAGE_KEY) -> DataFrame:
    """The latest fetch (by ``fetched_at``) of each page ``key``, whatever its status, with ``n_fetches``."""
    cols = [c for c in thread_pages.columns if c not in key]
    return thread_pages.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_f"),
        F.count(F.lit(1)).alias("n_fetches"),
    ).select(*key, *[F.col(f"_f.{c}").alias(c) for c in cols], "n_fetches")


def latest_page_fetch(thread_pages: DataFrame) -> DataFrame:
    """Page store view: the latest fetch of each URL, all columns, plus ``n_fetches``."""
    return latest_fetch(thread_pages, ["url"]).select(
        "url", "thread_id", "page_num", "fetched_at", "status", "html", "n_fetches"
    )


def used_fetches(threads: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Listed pages joined to their latest fetch: ``thread_id, page_num, url, fetched_at, status, html``."""
    fetches = latest_fetch(thread_pages.select(*PAGE_KEY, "fetched_at", "status", "html"))
    return page_urls(threads).join(fetches, PAGE_KEY, "inner").select(
        *PAGE_KEY, "url", "fetched_at", "status", "html"
    )


def html_comments(pages: DataFrame, **selector) -> DataFrame:
    """One row per comment block of each page row: ``pos``, ``text``, ``in_quote``."""
    return pages.withColumn("_b", F.explode(comment_blocks(F.col("html"), **selector))).select(
        *[c for c in pages.columns if c != "html"],
        F.col("_b.pos").alias("pos"),
        F.col("_b.text").alias("text"),
        F.col("_b.in_quote").alias("in_quote"),
    )


def is_marker_free(text_col="text", word: str = MARKER_WORD):
    return ~contains_word(text_col, word)


def within_length(text_col="text", max_chars: int = MAX_CHARS):
    return n_chars(text_col) <= max_chars


def kept_blocks(blocks: DataFrame, word: str = MARKER_WORD, max_chars: int = MAX_CHARS) -> DataFrame:
    """Blocks that pass, in order, the quote, marker-word and length filters (before cleaning)."""
    return blocks.where(~F.col("in_quote")).where(is_marker_free("text", word)).where(within_length("text", max_chars))


def harvest_blocks(threads: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """All comment blocks of the pages used by the harvest."""
    return html_comments(used_fetches(threads, thread_pages))


def page_comments(pages: DataFrame, keep_extra: str = "") -> DataFrame:
    """Cleaned comment messages of the kept blocks of each page: ``pos, comment, value`` in place of ``html``."""
    kept = kept_blocks(html_comments(pages.where(F.col("html").isNotNull())))
    cleaned = kept.withColumn("comment", clean_text(F.col("text"), keep_extra)).drop("text", "in_quote")
    return cleaned.withColumn("value", message_encode("comment"))


def harvest_comments(threads: DataFrame, thread_pages: DataFrame, keep_extra: str = "") -> DataFrame:
    """Cleaned comment messages of the pages used by the harvest: ``thread_id, page_num, pos, comment, value``."""
    pages = used_fetches(threads, thread_pages).select(*PAGE_KEY, "html")
    return page_comments(pages, keep_extra)


def harvest_funnel(threads: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Per thread: pages used, blocks found, and blocks removed by each filter in turn."""
    pages = used_fetches(threads, thread_pages)
    blocks = html_comments(pages.where(F.col("html").isNotNull()))
    quoted = F.col("in_quote")
    marker = ~quoted & contains_word("text", MARKER_WORD)
    too_long = ~quoted & ~contains_word("text", MARKER_WORD) & (n_chars("text") > MAX_CHARS)
    per_thread_blocks = blocks.groupBy("thread_id").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if(quoted).alias("n_quoted"),
        F.count_if(marker).alias("n_marker"),
        F.count_if(too_long).alias("n_too_long"),
    )
    per_thread_pages = pages.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n_pages"))
    counts = ["n_pages", "n_blocks", "n_quoted", "n_marker", "n_too_long"]
    out = (
        threads.select("thread_id")
        .join(per_thread_pages, "thread_id", "left")
        .join(per_thread_blocks, "thread_id", "left")
        .fillna(0, subset=counts)
    )
    return out.select(
        "thread_id", *[F.col(c).cast("bigint").alias(c) for c in counts],
        (F.col("n_blocks") - F.col("n_quoted") - F.col("n_marker") - F.col("n_too_long")).cast("bigint").alias("n_kept"),
    )


def missing_pages(threads: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Listed pages with no usable fetch (status 200 with a body): reason and last status."""
    usable = (F.col("status") == 200) & F.col("html").isNotNull()
    summary = thread_pages.groupBy(*PAGE_KEY).agg(
        F.max(usable).alias("_usable"),
        F.max_by(F.col("status"), F.col("fetched_at")).alias("last_status"),
    )
    return (
        page_urls(threads)
        .join(summary, PAGE_KEY, "left")
        .where(F.col("_usable").isNull() | ~F.col("_usable"))
        .select(
            *PAGE_KEY,
            "url",
            F.when(F.col("_usable").isNull(), F.lit("never_fetched")).otherwise(F.lit("failed")).alias("reason"),
            F.col("last_status").cast("int").alias("last_status"),
        )
    )


def crawl_thread_pages(threads: DataFrame, thread_pages: DataFrame) -> DataFrame:
    """Per thread with page 1 reachable: the last page reachable by next-page links.

    Page 1 is reachable when its latest fetch is usable; page n+1 when page n is
    and page n links to ``<base>/page-<n+1>`` and page n+1's fetch is usable.
    ``G`` holds pages that are usable and linked from a usable previous page
    (page 1 needs no link); the answer is the end of the run of ``G`` starting
    at page 1, found with an anti-join on ``page_num + 1`` instead of a
    per-thread loop.
    """
    fetch = latest_fetch(thread_pages.select(*PAGE_KEY, "fetched_at", "status", "html"))
    base = threads.select("thread_id", "num_pages", F.regexp_replace("base_url", "/$", "").alias("_base"))
    usable = fetch.where((F.col("status") == 200) & F.col("html").isNotNull())
    linked = usable.join(base, "thread_id").select(
        "thread_id",
        "page_num",
        "num_pages",
        F.array_contains(
            page_links(F.col("html")),
            F.concat(F.col("_base"), F.lit("/page-"), (F.col("page_num") + 1).cast("string")),
        ).alias("_links_next"),
    )
    prev = linked.where(F.col("_links_next")).select(
        "thread_id", (F.col("page_num") + 1).alias("page_num")
    )
    g = linked.where(F.col("page_num") == 1).select("thread_id", "page_num", "num_pages").unionByName(
        linked.join(prev, PAGE_KEY, "left_semi").where(F.col("page_num") > 1).select("thread_id", "page_num", "num_pages")
    )
    nxt = g.select("thread_id", (F.col("page_num") - 1).alias("page_num"))
    ends = g.join(nxt, PAGE_KEY, "left_anti")
    starts = g.where(F.col("page_num") == 1).select("thread_id")
    last = ends.join(starts, "thread_id", "left_semi").groupBy("thread_id").agg(
        F.min("page_num").alias("last_page"), F.first("num_pages").alias("num_pages")
    )
    return last.select(
        "thread_id",
        F.col("last_page").cast("int").alias("last_page"),
        (F.col("last_page") > F.col("num_pages")).alias("beyond_listed"),
    )


# Page URLs in plain SQL over a ``threads`` view, used to check ``page_urls``.
PAGE_URLS_SQL = """
SELECT thread_id, CAST(n AS INTEGER) AS page_num, base_url || '/page-' || CAST(n AS VARCHAR) AS url
FROM (SELECT thread_id, base_url, UNNEST(generate_series(1, num_pages)) AS n FROM threads WHERE num_pages >= 1) AS p
"""
