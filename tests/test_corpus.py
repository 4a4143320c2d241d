import itertools
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

from commentflow.functions.text import WHITESPACE
from commentflow.operators import corpus
from commentflow.plans import jobs

ROOT = "file:/srv/reviews"
T0 = datetime(2026, 6, 1, tzinfo=timezone.utc)

# A made-up corpus listing with the awkward cases a real folder has.
LISTING = [
    (f"{ROOT}/neg/1.txt", "món ngon\r\nlắm_nha\r".encode()),
    (f"{ROOT}/pos/1.txt", "﻿Đẹp quá 😀 ".encode()),
    (f"{ROOT}/pos/2.txt", b""),
    (f"{ROOT}/pos/3.txt", b"ok \xe1\x80"),
    (f"{ROOT}/neg/archive/4.txt", b"deeper"),
    (f"{ROOT}/Neg/5.txt", b"case"),
    (f"{ROOT}/neg/6.TXT", b"suffix"),
    (f"{ROOT}/neg/7.txt.bak", b"backup"),
    (f"{ROOT}/unsup/8.txt", b"other"),
    (f"{ROOT}/neg/9.txt", "  a  b  ".encode()),
]


def _files(spark):
    rows = [(p, T0, len(c), c) for p, c in LISTING]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, n_bytes bigint, content binary")


def test_scan_and_quarantine(spark):
    files = _files(spark)
    got = {r.path: (r.label, r.file_name, r.raw, r.text) for r in corpus.scan_corpus(files, ROOT).collect()}
    assert got == {
        f"{ROOT}/neg/1.txt": ("neg", "1.txt", "món ngon\nlắm_nha\n", "món ngon\nlắm_nha"),
        f"{ROOT}/pos/1.txt": ("pos", "1.txt", "﻿Đẹp quá 😀 ", "﻿Đẹp quá 😀"),
        f"{ROOT}/pos/2.txt": ("pos", "2.txt", "", ""),
        f"{ROOT}/neg/9.txt": ("neg", "9.txt", "  a  b  ", "a  b"),
    }
    q = corpus.corpus_quarantine(files, ROOT).collect()
    assert [r.path for r in q] == [f"{ROOT}/pos/3.txt"]
    c = corpus.corpus_count(files, ROOT).first()
    assert (c.n_files, c.n_neg, c.n_pos, c.n_quarantined) == (4, 2, 2, 1)
    pub = {r.path: r.comment for r in corpus.publish_rows(corpus.scan_corpus(files, ROOT)).collect()}
    assert pub[f"{ROOT}/pos/1.txt"] == "ẹp quá "
    assert pub[f"{ROOT}/neg/1.txt"] == "món ngon\nlắmnha"


def test_csv_snapshot_round_trip(spark, tmp_path):
    values = [" outer ", "line\nbreak", 'say "hi"', "\ttab", "", "plain"]
    df = spark.createDataFrame([(v,) for v in values], "comment string")
    path = str(tmp_path / "snap")
    jobs.write_csv_snapshot(df, path)
    jobs.write_csv_snapshot(df, path)
    back = sorted((r.comment for r in jobs.read_csv_snapshot(spark, path).collect()), key=lambda x: (x is None, x))
    assert back == sorted([v if v else None for v in values], key=lambda x: (x is None, x))
    header = [p for p in (tmp_path / "snap").iterdir() if p.name.startswith("part-")][0].read_text().split("\n")[0]
    assert header == '"comment"'


def _published_pandas(path):
    files = pq.read_table(f"{path}/review_files.parquet").to_pandas()
    out = []
    for r in files.itertuples():
        m = re.fullmatch(r"file:/data/reviews/(neg|pos)/([^/]*\.txt)", r.path)
        if not m:
            continue
        try:
            text = r.content.decode("utf-8")
        except UnicodeDecodeError:
            continue
        text = text.replace("\r\n", "\n").replace("\r", "\n").strip(WHITESPACE)
        keep = re.sub("[^a-zA-Z" + re.escape(WHITESPACE) + "àáảãạăắằẳẵặâấầẩẫậèéẻẽẹêếềểễệìíỉĩịòóỏõọôốồổỗộơớờởỡợùúủũụưứừửữựỳýỷỹỵđ]", "", text)
        out.append((r.path, m.group(1), keep))
    return out


def test_published_matches_python(spark, small):
    from commentflow.plans import queries

    got = {(r.path, r.label, r.comment) for r in queries.message_encode_query(spark, small).join(
        queries.corpus_scan(spark, small).select("path", "label"), "path").collect()}
    assert got == set(_published_pandas(small))


def test_top_words_brute_force(spark, medium):
    from collections import Counter

    from commentflow.plans import queries

    pub = _published_pandas(medium)
    got = {(r.label, r.rank): (r.word, r.n) for r in queries.top_words_by_label(spark, medium).collect()}
    for label in ("neg", "pos"):
        c = Counter(w.lower() for p, lab, t in pub if lab == label for w in re.split("[" + re.escape(WHITESPACE) + "]+", t) if w)
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert [got[(label, i + 1)] for i in range(len(top))] == top


def test_near_duplicates_brute_force(spark, small):
    from commentflow.plans import queries

    def shingles(t):
        w = [x for x in re.split("[" + re.escape(WHITESPACE) + "]+", t.lower()) if x]
        return set(w) if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    pub = [(p, shingles(t)) for p, _, t in _published_pandas(small) if t]
    pub = [(p, s) for p, s in pub if s]
    exact = {}
    for (pa, a), (pb, b) in itertools.combinations(sorted(pub), 2):
        exact[(pa, pb)] = len(a & b) / len(a | b)
    got = {(r.path_a, r.path_b): r.jaccard for r in queries.near_duplicate_comments(spark, small).collect()}
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
    for pair, j in got.items():
        assert abs(exact[pair] - j) < 1e-12 and j >= 0.7


def test_near_duplicates_find_edited_copies(spark):
    # Made-up comments: a base text, a one-word edit of it, an exact copy and an unrelated text.
    base = " ".join(f"tu{i}" for i in range(40))
    edited = base.replace("tu20", "khac")
    rows = [("p/a", "neg", base), ("p/b", "pos", edited), ("p/c", "neg", base), ("p/d", "pos", "hoan toan khac biet nhe")]
    df = spark.createDataFrame(rows, "path string, label string, comment string")
    got = {(r.path_a, r.path_b): r.jaccard for r in corpus.near_duplicate_comments(df).collect()}
    assert got[("p/a", "p/c")] == 1.0
    assert abs(got[("p/a", "p/b")] - 35 / 41) < 1e-12 and abs(got[("p/b", "p/c")] - 35 / 41) < 1e-12
    assert not any("p/d" in k for k in got)


def test_missing_class_and_stray_files(spark, tmp_path):
    files = _files(spark)
    only_neg = files.where("path like '%/neg/%'")
    assert corpus.corpus_count(only_neg, ROOT).first().n_files == 2
    assert corpus.report_missing_classes(corpus.corpus_count(only_neg, ROOT).first()) == ["pos"]
    stray = files.unionByName(files.limit(1).selectExpr("'file:/data/a.txt' path", "modified_at", "n_bytes", "content"))
    assert corpus.corpus_count(stray, ROOT).first().n_files == 4
    quarantine = str(tmp_path / "q")
    assert jobs.publish_corpus(files.where("false"), ROOT, str(tmp_path / "csv"), None, quarantine).count() == 0
    assert not (tmp_path / "q").exists() and not (tmp_path / "csv").exists()
