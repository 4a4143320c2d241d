from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commentflow.functions.text import VIETNAMESE_LOWER, WHITESPACE, clean_text, contains_word, strip_text, words

# Cleaning cases: input, expected output after strip then clean.
CLEAN_CASES = [
    ("món ngon\n", "món ngon"),
    ("phục_vụ tốt", "phụcvụ tốt"),
    ("Đẹp và Ổn", "ẹp và n"),
    ("giá 50k , rẻ !", "giá k  rẻ "),
    ("vui 😀", "vui "),
    ("ca\u0301 kho", "ca kho"),
    ("\u00a0a\u00a0b\nc\u00a0", "a\u00a0b\nc"),
    ("über café", "ber café"),
    ("123!", ""),
    ("\ufeffok", "ok"),
]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, s string")
    return [r.o for r in df.select("id", fn(F.col("s")).alias("o")).orderBy("id").collect()]


def test_strip_then_clean(spark):
    got = _apply(spark, [c[0] for c in CLEAN_CASES], lambda c: clean_text(strip_text(c)))
    assert got == [c[1] for c in CLEAN_CASES]


def test_strip_matches_python_whitespace(spark):
    samples = [WHITESPACE + "a b" + WHITESPACE, "\ufeff x ", "\u200b x", "", "   "]
    got = _apply(spark, samples, strip_text)
    assert got == [s.strip() for s in samples]


def test_whitespace_set_is_pythons():
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_words_and_marker(spark):
    got = _apply(spark, ["  a　bb\tc  ", ""], words)
    assert got == [["a", "bb", "c"], []]
    cases = {"An said: a": True, "(said)": True, "said": True, "Said": False, "saids": False,
             "unsaid": False, "đsaid": False, "said_": False, "x said\n": True, "": False}
    got = _apply(spark, list(cases), lambda c: contains_word(c, "said"))
    assert got == list(cases.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_clean_is_idempotent_subsequence(spark, texts):
    once = _apply(spark, texts, clean_text)
    twice = _apply(spark, once, clean_text)
    assert once == twice
    for src, out in zip(texts, once):
        it = iter(src)
        assert all(ch in it for ch in out)


def test_cleaning_keeps_exactly_the_listed_letters(spark):
    every = "".join(chr(c) for c in range(1, 0x2100))
    kept = spark.range(1).select(clean_text(F.lit(every))).first()[0]
    assert kept == "".join(c for c in every if c in WHITESPACE or c in VIETNAMESE_LOWER or (c.isascii() and c.isalpha()))
