import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from commentflow.operators import learning
from commentflow.operators.corpus import publish_rows, scan_corpus
from commentflow.plans import queries
from commentflow.plans.queries import REVIEWS_ROOT
from commentflow.sources.tables import review_files


def test_calibration_is_the_minimum(spark, medium):
    got = queries.calibrate_scores(spark, medium).first()
    rows = queries._corpus_scores(spark, medium).where("error is null").select("logit1", "label").toPandas()
    x = rows.logit1.to_numpy()
    y = (rows.label == "pos").to_numpy().astype(float)

    def loss(a, b):
        z = a * x + b
        return np.mean(np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z)

    assert got.n == len(x)
    assert abs(loss(got.a, got.b) - got.log_loss) < 1e-12
    for da, db in [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)]:
        assert loss(got.a + da, got.b + db) >= got.log_loss


def test_threshold_sweep_brute_force(spark, medium):
    rows = queries._corpus_scores(spark, medium).where("error is null").select("p1", "label").toPandas()
    got = {round(r.threshold, 2): r for r in queries.threshold_sweep(spark, medium).collect()}
    assert len(got) == 19
    truth = rows.label == "pos"
    for t in learning.THRESHOLDS:
        pred = rows.p1 > t
        r = got[round(t, 2)]
        assert (r.tp, r.fp, r.tn, r.fn) == (int((pred & truth).sum()), int((pred & ~truth).sum()),
                                            int((~pred & ~truth).sum()), int((~pred & truth).sum()))


def test_classifier_quality(spark, medium):
    cv = {r.fold: r for r in queries.cross_validate_classifier(spark, medium).collect()}
    assert sorted(cv) == [0, 1, 2, 3, 4]
    assert all(r.accuracy >= 0.8 for r in cv.values())
    held = queries.train_sentiment_classifier(spark, medium).toPandas()
    assert ((held.label == "pos").astype(int) == held.prediction).mean() >= 0.8
    assert ((held.p_pos > 0.5).astype(int) == held.prediction).all()


def test_messages_are_cleaned_as_the_corpus(spark, small, tmp_path):
    """A corpus comment sent as it was written scores like the corpus file."""
    published = publish_rows(scan_corpus(review_files(spark, small), REVIEWS_ROOT))
    learning.fit_classifier(published, str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    sent = scan_corpus(review_files(spark, small), REVIEWS_ROOT).select("path", "text")
    a = learning.score_texts_trained(model, sent).select("path", F.col("p_pos").alias("a"))
    b = learning.predict_with(model, published.select("path", "comment")).select("path", F.col("p_pos").alias("b"))
    assert a.join(b, "path").where("abs(a - b) > 1e-12").count() == 0
