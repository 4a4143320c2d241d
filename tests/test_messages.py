import json

from pyspark.sql import functions as F

from commentflow.functions.messages import (
    envelope_extract,
    message_encode,
    payload_decode,
    payload_is_valid_utf8,
    result_encode,
    result_parse,
)

# Payload cases: raw payload, expected (text, error).
ENVELOPE_CASES = [
    ('{"comment": "ngon quá"}', ("ngon quá", None)),
    ('{"comment": "ngon", "id": 7}', ("ngon", None)),
    ('{"comment": " "}', (" ", None)),
    ("ngon quá", ("ngon quá", None)),
    ("123 abc", ("123 abc", None)),
    ("true story", ("true story", None)),
    ("{'comment': 'a'}", ("{'comment': 'a'}", None)),
    ('{"comment": "a"} x', ('{"comment": "a"} x', None)),
    ('{"comment": "a', ('{"comment": "a', None)),
    ('{"comment": ""}', (None, "no_comment")),
    ('{"comment": null}', (None, "no_comment")),
    ('{"id": 7}', (None, "no_comment")),
    ('{"Comment": "x"}', (None, "no_comment")),
    ('{"comment": 5}', (None, "comment_not_string")),
    ('{"comment": ["a"]}', (None, "comment_not_string")),
    ("123", (None, "not_object")),
    ('"hi"', (None, "not_object")),
    ("[1]", (None, "not_object")),
    ("true", (None, "not_object")),
    ("null", (None, "not_object")),
    ("", (None, "empty_payload")),
    (None, (None, "null_payload")),
    ('{"comment": "a", "comment": "b"}', ('{"comment": "a", "comment": "b"}', None)),
    ("NaN", ("NaN", None)),
    ('{"comment": NaN}', ('{"comment": NaN}', None)),
    ("[1,]", ("[1,]", None)),
    ("\ufeff{\"comment\": \"a\"}", ("\ufeff{\"comment\": \"a\"}", None)),
    (' {"comment": "caf\\u00e9"} ', ("café", None)),
    ('1,0],[5', ('1,0],[5', None)),
    ("   ", ("   ", None)),
]


def test_envelope_cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(ENVELOPE_CASES)], "id int, p string")
    rows = df.select("id", envelope_extract(F.col("p")).alias("e")).orderBy("id").collect()
    got = [(r.e.text, r.e.error) for r in rows]
    assert got == [c[1] for c in ENVELOPE_CASES]


def test_decode_replaces_maximal_subparts(spark):
    raw = [b"ok", b"\xff", b"a\xe1\x80", b"\xed\xa0\x80x", b"", None, b"\xef\xbb\xbfx\r\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "id int, v binary")
    rows = df.select("id", payload_decode("v").alias("s"), payload_is_valid_utf8("v").alias("ok")).orderBy("id").collect()
    assert [r.s for r in rows] == [None if v is None else v.decode("utf-8", "replace") for v in raw]
    assert [r.ok for r in rows] == [True, False, False, False, True, None, True]


def test_message_round_trip(spark):
    comments = ["ngon quá", 'q"uo\\te', "tab\there\nnew", "ẹp và n", " ", "\u0001x"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(comments)], "id int, c string")
    out = df.select("id", message_encode("c").alias("v")).orderBy("id").collect()
    for c, r in zip(comments, out):
        assert json.loads(bytes(r.v).decode("utf-8")) == {"comment": c}
        assert "\\u" not in bytes(r.v).decode("utf-8") or any(ord(ch) < 32 for ch in c)
    back = df.select("id", envelope_extract(message_encode("c").cast("string")).alias("e")).orderBy("id").collect()
    assert [r.e.text for r in back] == comments


def test_result_encode_parse(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.25, 0.75, None), (2, None, None, None, "no_comment")],
        "id int, pred int, p0 double, p1 double, err string",
    )
    enc = df.select("id", result_encode("pred", "p0", "p1", "err").alias("r"))
    rows = enc.orderBy("id").collect()
    assert json.loads(rows[0].r) == {"prediction": 1, "probabilities": [0.25, 0.75]}
    assert json.loads(rows[1].r) == {"prediction": None, "probabilities": []}
    parsed = enc.select("id", result_parse("r").alias("x")).orderBy("id").collect()
    assert (parsed[0].x.prediction, json.loads(parsed[0].x.probabilities)) == (1.0, [0.25, 0.75])
    assert (parsed[1].x.prediction, parsed[1].x.probabilities) == (None, "[]")
