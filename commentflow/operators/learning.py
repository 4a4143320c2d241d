"""Evaluation against the corpus classes, score calibration and a trained text classifier.

All fitting runs on Spark ML: the classifier is a pipeline of a whitespace
tokenizer, word hashing and multinomial Naive Bayes; the calibration is a
Newton fit of a logistic curve on grouped logits.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentflow.functions.text import WHITESPACE_CLASS, clean_text

THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def truth_col(label="label"):
    return (F.col(label) == F.lit("pos")).cast("int")


def _ratio(num, den):
    return F.when(den > 0, num / den)


def _metrics(tp, fp, tn, fn):
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    f1 = F.when(precision.isNotNull() & recall.isNotNull() & (precision + recall > 0),
                2 * precision * recall / (precision + recall))
    return precision, recall, f1


def evaluate_on_corpus(corpus_scores: DataFrame) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 of the labels against the classes."""
    t = truth_col()
    p = F.col("prediction")
    ok = F.col("error").isNull()
    agg = corpus_scores.agg(
        F.count_if(~ok).alias("n_errors"),
        F.count_if(ok & (p == 1) & (t == 1)).alias("tp"),
        F.count_if(ok & (p == 1) & (t == 0)).alias("fp"),
        F.count_if(ok & (p == 0) & (t == 0)).alias("tn"),
        F.count_if(ok & (p == 0) & (t == 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    precision, recall, f1 = _metrics(tp, fp, tn, fn)
    return agg.select(
        "n_errors", "tp", "fp", "tn", "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def threshold_sweep(corpus_scores: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Confusion counts, precision, recall and F1 at each threshold, in one pass.

    Each threshold is a set of conditional counts in a single aggregate; the
    one result row is then unpivoted, so there is no join or repeated scan.
    """
    ok = corpus_scores.where(F.col("error").isNull())
    t = truth_col()
    aggs = []
    for i, th in enumerate(thresholds):
        pred = F.col("p1") > F.lit(float(th))
        aggs += [
            F.count_if(pred & (t == 1)).alias(f"tp{i}"),
            F.count_if(pred & (t == 0)).alias(f"fp{i}"),
            F.count_if(~pred & (t == 0)).alias(f"tn{i}"),
            F.count_if(~pred & (t == 1)).alias(f"fn{i}"),
        ]
    wide = ok.agg(*aggs)
    rows = ", ".join(f"{float(th)}D, tp{i}, fp{i}, tn{i}, fn{i}" for i, th in enumerate(thresholds))
    long = wide.selectExpr(f"stack({len(thresholds)}, {rows}) as (threshold, tp, fp, tn, fn)")
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    precision, recall, f1 = _metrics(tp, fp, tn, fn)
    return long.select("threshold", "tp", "fp", "tn", "fn", precision.alias("precision"),
                       recall.alias("recall"), f1.alias("f1"))


def calibrate_scores(corpus_scores: DataFrame, max_iter: int = 50, tol: float = 1e-12) -> DataFrame:
    """Fit ``q = 1/(1+exp(-(a*x + b)))`` of the logit ``x`` to the classes by unpenalised log loss.

    Rows are first reduced to weighted ``(x, truth)`` groups (exact, and a
    discrete logit becomes a few thousand rows). The fit is Newton's method:
    each step is one aggregate of the gradient and the 2x2 Hessian over the
    groups, so the data never leaves the executors and a handful of steps
    reach machine precision.
    """
    rows = corpus_scores.where(F.col("error").isNull()).select(
        F.col("logit1").alias("x"), truth_col().cast("double").alias("y")
    )
    grouped = rows.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")).cache()
    x, y, w = F.col("x"), F.col("y"), F.col("w")
    a, b = 0.0, 0.0
    for _ in range(max_iter):
        z = F.lit(a) * x + F.lit(b)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        r = w * (p - y)
        h = w * p * (F.lit(1.0) - p)
        g = grouped.agg(
            F.sum(r * x).alias("ga"), F.sum(r).alias("gb"),
            F.sum(h * x * x).alias("haa"), F.sum(h * x).alias("hab"), F.sum(h).alias("hbb"),
        ).first()
        if g["hbb"] is None:
            break
        det = g["haa"] * g["hbb"] - g["hab"] ** 2
        if det <= 0:
            break
        da = (g["hbb"] * g["ga"] - g["hab"] * g["gb"]) / det
        db = (g["haa"] * g["gb"] - g["hab"] * g["ga"]) / det
        a, b = a - da, b - db
        if abs(da) + abs(db) <= tol * (1.0 + abs(a) + abs(b)):
            break
    z = F.lit(a) * x + F.lit(b)
    # log(1 + exp(-|z|)) + max(z, 0) - y*z is the stable log loss of a logistic output.
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    out = grouped.agg(
        (F.sum(w * loss) / F.sum(w)).alias("log_loss"),
        F.sum(w).cast("bigint").alias("n"),
    ).select(F.lit(a).alias("a"), F.lit(b).alias("b"), "log_loss", "n")
    return out


# -- trained classifier -------------------------------------------------------

def labelled_comments(published: DataFrame) -> DataFrame:
    """Non-empty published comments with ``y`` (1 for 'pos') and the file number."""
    number = F.regexp_extract(F.col("path"), r"/([0-9]+)\.txt$", 1)
    return (
        published.where(F.col("comment") != F.lit(""))
        .select("path", "label", "comment", truth_col().cast("double").alias("y"),
                F.when(number != F.lit(""), number.cast("decimal(38,0)")).alias("file_number"))
    )


def fold_of(n_folds: int = 5):
    return F.pmod(F.col("file_number"), F.lit(n_folds)).cast("int")


def classifier_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    """Whitespace words, lower-cased and hashed into term counts, then multinomial Naive Bayes.

    Naive Bayes fits in a single aggregation pass over the term counts, so
    training cost stays one scan of the corpus however large it grows.
    """
    tok = RegexTokenizer(inputCol="comment", outputCol="words", pattern="[" + WHITESPACE_CLASS + "]+",
                         toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="y", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tok, tf, nb])


def predict_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``p_pos`` and ``prediction`` (1 exactly when p_pos > 0.5)."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, p.alias("p_pos")).withColumn("prediction", (F.col("p_pos") > 0.5).cast("int"))


def train_classifier(published: DataFrame, test_fold: int = 0, n_folds: int = 5):
    """Fit on files whose number mod ``n_folds`` differs from ``test_fold``; return (model, test rows)."""
    data = labelled_comments(published).where(F.col("file_number").isNotNull())
    fold = fold_of(n_folds)
    train = data.where(fold != test_fold)
    test = data.where(fold == test_fold)
    model = classifier_pipeline().fit(train)
    return model, test


def fit_classifier(published: DataFrame, model_path: str) -> None:
    """Fit on the whole corpus and save the classifier to ``model_path``."""
    classifier_pipeline().fit(labelled_comments(published)).write().overwrite().save(model_path)


def held_out_predictions(published: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predictions on the held-out files (number mod 5 = 0); the fitted model is saved to ``model_path``."""
    model, test = train_classifier(published, 0)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict_with(model, test).select("path", "label", "prediction", "p_pos")


def out_of_fold_predictions(published: DataFrame, n_folds: int = 5) -> DataFrame:
    """Each file's prediction from the model trained without its fold."""
    parts = []
    for f in range(n_folds):
        model, test = train_classifier(published, f, n_folds)
        parts.append(predict_with(model, test).withColumn("fold", F.lit(f)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(published: DataFrame, n_folds: int = 5) -> DataFrame:
    """Per fold: test files and accuracy of the model trained on the other folds."""
    oof = out_of_fold_predictions(published, n_folds)
    return oof.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("y").cast("int")).cast("double")).alias("accuracy"),
    ).select(F.col("fold").cast("int"), "n_test", "accuracy")


def label_noise_candidates(published: DataFrame, margin: float = 0.9, n_folds: int = 5) -> DataFrame:
    """Files whose out-of-fold probability of their own class is below ``1 - margin``."""
    oof = out_of_fold_predictions(published, n_folds)
    p_own = F.when(F.col("y") == 1, F.col("p_pos")).otherwise(1 - F.col("p_pos"))
    return oof.where(p_own < F.lit(1 - margin)).select(
        "path", "label", "p_pos", p_own.alias("p_own_class"), "fold"
    )


def score_texts_trained(model: PipelineModel, extracted: DataFrame) -> DataFrame:
    """Score envelope texts, cleaned as the corpus is, with a fitted classifier; rows with an error keep it and get nulls."""
    ok = extracted.where(F.col("text").isNotNull()).withColumn("comment", clean_text(F.col("text")))
    scored = predict_with(model, ok).select(*[c for c in extracted.columns], "p_pos", "prediction")
    bad = extracted.where(F.col("text").isNull()).select(
        *extracted.columns, F.lit(None).cast("double").alias("p_pos"), F.lit(None).cast("int").alias("prediction")
    )
    return scored.unionByName(bad)
