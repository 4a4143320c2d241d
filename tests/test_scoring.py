import math

from pyspark.sql import functions as F

from commentflow.functions.scoring import encode_tokens, softmax2, standin_score, threshold_label
from commentflow.operators.backends import FailingModel, StandInModel, standin_predict
from commentflow.operators.scoring import score_messages, with_scores
from commentflow.sources.tables import messages

# Logits, expected P(class 1) and label at threshold 0.3.
SOFTMAX_CASES = [
    ((0.0, 0.0), 0.5, 1),
    ((0.0, -0.5), 0.377541, 1),
    ((0.0, -0.84), 0.301535, 1),
    ((0.0, -0.85), 0.299433, 0),
    ((1000.0, 0.0), 0.0, 0),
    ((0.0, 1000.0), 1.0, 1),
]


def test_softmax_and_threshold(spark):
    df = spark.createDataFrame([(i, a, b) for i, ((a, b), _, _) in enumerate(SOFTMAX_CASES)], "id int, l0 double, l1 double")
    p = softmax2("l0", "l1")
    rows = df.select("id", p["p0"].alias("p0"), p["p1"].alias("p1"),
                     threshold_label(p["p1"]).alias("y")).orderBy("id").collect()
    for r, (_, p1, y) in zip(rows, SOFTMAX_CASES):
        assert abs(r.p1 - p1) < 1e-6 and r.y == y
        assert abs(r.p0 + r.p1 - 1.0) < 1e-12
    edge = spark.createDataFrame([(0.3,), (0.35,), (float("nan"),), (None,)], "p double")
    assert [r.y for r in edge.select(threshold_label("p").alias("y")).collect()] == [0, 1, 0, None]


def test_standin_expression_matches_python(spark):
    texts = ["a bb ccc", "", "   ", "😀 x", "w " * 300, "Đẹp và　Ổn", "cá"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = [r.s for r in df.select("id", standin_score("t").alias("s")).orderBy("id").collect()]
    assert [int(round(v * 16)) for v in standin_predict(texts)[:, 1]] == got


def test_label_is_score_at_least_minus_13(spark, small):
    s = score_messages(messages(spark, small)).where(F.col("error").isNull())
    bad = s.where((F.col("prediction") == 1) != (F.col("logit1") * 16 >= -13)).count()
    assert bad == 0


def test_udf_path_equals_expression(spark, small):
    m = messages(spark, small)
    a = score_messages(m).select("topic", "partition_id", "msg_offset", "prediction", "p1", "error")
    b = score_messages(m, backend=StandInModel(via_udf=True)).select(
        "topic", "partition_id", "msg_offset", "prediction", "p1", "error")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failing_text_only_fails_its_row(spark):
    # Made-up comments; the second one carries the replacement character the test model rejects.
    texts = ["tốt lắm", "hỏng \ufffd", "ngon", None]
    df = spark.createDataFrame([(i, t, None if t else "null_payload") for i, t in enumerate(texts)],
                               "id int, text string, error string").coalesce(1)
    rows = with_scores(df, FailingModel()).orderBy("id").collect()
    assert [r.error for r in rows] == [None, "model_error", None, "null_payload"]
    good = standin_predict(["tốt lắm", "ngon"])[:, 1]
    assert abs(rows[0].p1 - 1 / (1 + math.exp(-good[0]))) < 1e-12
    assert abs(rows[2].p1 - 1 / (1 + math.exp(-good[1]))) < 1e-12
    assert rows[1].p1 is None and rows[1].prediction is None


def test_token_encoding(spark):
    texts = ["a", " ".join(["w"] * 254), " ".join(["w"] * 300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    enc = encode_tokens("t")
    rows = df.select("id", enc.alias("e")).orderBy("id").collect()
    assert [sum(r.e.attention_mask) for r in rows] == [3, 256, 256]
    assert all(len(r.e.input_ids) == 256 and r.e.input_ids[0] == 0 for r in rows)
