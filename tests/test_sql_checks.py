import duckdb

from commentflow.operators.harvest import PAGE_URLS_SQL
from commentflow.operators.records import OFFSET_GAPS_SQL, REPLAY_COUNTS_SQL
from commentflow.plans import queries


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("messages", "threads"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_queries_equal_sql(spark, medium):
    cases = [
        (queries.offset_gaps, OFFSET_GAPS_SQL),
        (queries.page_urls, PAGE_URLS_SQL),
        (queries.dedup_replayed_messages, REPLAY_COUNTS_SQL),
    ]
    for fn, sql in cases:
        got = sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in fn(spark, medium).collect()),
                     key=repr)
        want = sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in _duck(medium, sql)),
                      key=repr)
        assert len(got) == len(want)
        if fn is queries.dedup_replayed_messages:
            got = [r[:3] + r[4:] for r in got]
            want = [r[:3] + r[4:] for r in want]
        assert got == want, fn.__name__
