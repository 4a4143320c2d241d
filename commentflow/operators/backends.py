"""Model backends: what turns comment texts into two logits.

A backend exposes ``logits(text) -> struct<logit0 double, logit1 double, error string>``.

* ``StandInModel`` is a fixed arithmetic model with no sentiment meaning. Its
  math is expressible in Spark SQL, so by default it runs as a JVM expression;
  ``via_udf=True`` routes it through the same Arrow UDF path a real model uses.
* ``PythonModel`` subclasses serve a model that only exists in Python. The model
  is loaded once per Python worker, texts go through it in Arrow batches, and a
  batch that raises is retried text by text so a bad text only fails its own row.
  A model that cannot be loaded fails the job.
* ``TransformerModel`` wraps a fine-tuned two-label sequence classifier (a
  PhoBERT-style encoder). It needs ``torch`` and ``transformers`` on the
  executors and a weights file; neither ships with this library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from commentflow.functions.messages import MODEL_ERROR
from commentflow.functions.scoring import LOGIT_SCALE, MAX_CONTENT_TOKENS, standin_logits
from commentflow.functions.text import WHITESPACE
from commentflow.session import ship_package

LOGITS_SCHEMA = "logit0 double, logit1 double, error string"

# Models loaded in this Python worker, by backend key.
_LOADED: dict[str, object] = {}


class PythonModel:
    """A model served from Python through an iterator Arrow UDF."""

    batch_size = 64

    def key(self) -> str:
        """Names the model in a worker process, which loads each name once; different models need different names."""
        raise NotImplementedError

    def load(self):
        """Return a callable mapping ``list[str]`` to an ``(n, 2)`` array of logits."""
        raise NotImplementedError

    def logits(self, text: Column | str) -> Column:
        backend = self

        @pandas_udf(LOGITS_SCHEMA)
        def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = loaded(backend)
            for texts in batches:
                yield _score_isolated(model, texts, backend.batch_size)

        col = F.col(text) if isinstance(text, str) else text
        ship_package(SparkSession.getActiveSession())
        return infer(col)


def loaded(backend: PythonModel):
    """The backend's model, loaded at its first use in this worker process."""
    key = backend.key()
    if key not in _LOADED:
        _LOADED[key] = backend.load()
    return _LOADED[key]


def score_texts(backend: PythonModel, texts: list[str]) -> pd.DataFrame:
    """``logit0, logit1, error`` of texts that the model gets in one call; if that fails, one by one."""
    return _score_isolated(loaded(backend), pd.Series(texts, dtype=object), max(1, len(texts)))


def _score_isolated(model, texts: pd.Series, batch_size: int) -> pd.DataFrame:
    """Score non-null texts in mini-batches; a failing batch is retried text by text."""
    n = len(texts)
    logit0 = [None] * n
    logit1 = [None] * n
    error = [None] * n
    present = np.flatnonzero(texts.notna().to_numpy())
    for start in range(0, len(present), batch_size):
        idx = present[start:start + batch_size]
        chunk = [texts.iloc[i] for i in idx]
        try:
            res = np.asarray(model(chunk), dtype=float).reshape(len(chunk), 2)
            for j, i in enumerate(idx):
                logit0[i], logit1[i] = float(res[j, 0]), float(res[j, 1])
        except Exception:
            for i, t in zip(idx, chunk):
                try:
                    r = np.asarray(model([t]), dtype=float).reshape(2)
                    logit0[i], logit1[i] = float(r[0]), float(r[1])
                except Exception:
                    error[i] = MODEL_ERROR
    return pd.DataFrame({"logit0": logit0, "logit1": logit1, "error": error})


def standin_predict(texts: list[str], max_tokens: int = MAX_CONTENT_TOKENS) -> np.ndarray:
    """Python form of the stand-in model, equal to ``standin_logits``."""
    out = np.zeros((len(texts), 2))
    for i, t in enumerate(texts):
        toks = _split_ws(t)
        s = sum(((ord(w[0]) + len(w)) % 7) - 3 for w in toks[:max_tokens])
        out[i, 1] = s / LOGIT_SCALE
    return out


_WS = frozenset(WHITESPACE)


def _split_ws(t: str) -> list[str]:
    toks, cur = [], []
    for ch in t:
        if ch in _WS:
            if cur:
                toks.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        toks.append("".join(cur))
    return toks


class StandInModel(PythonModel):
    """The stand-in model: logits ``[0, s / 16]`` with ``s`` from ``standin_score``."""

    def __init__(self, via_udf: bool = False):
        self.via_udf = via_udf

    def key(self) -> str:
        return "standin"

    def load(self):
        return standin_predict

    def logits(self, text: Column | str) -> Column:
        if self.via_udf:
            return super().logits(text)
        s = standin_logits(text)
        col = F.col(text) if isinstance(text, str) else text
        ok = col.isNotNull()
        return F.struct(
            F.when(ok, s["logit0"]).alias("logit0"),
            F.when(ok, s["logit1"]).alias("logit1"),
            F.lit(None).cast("string").alias("error"),
        )


class FailingModel(PythonModel):
    """The stand-in model, except that it raises on any text containing ``marker``.

    Used to show that one failing text only turns its own row into an error row.
    """

    def __init__(self, marker: str = "\ufffd"):
        self.marker = marker

    def key(self) -> str:
        return f"failing:{ord(self.marker[0]) if self.marker else 0}"

    def load(self):
        marker = self.marker

        def predict(texts: list[str]) -> np.ndarray:
            if any(marker in t for t in texts):
                raise ValueError("model failed on a marked text")
            return standin_predict(texts)

        return predict


class TransformerModel(PythonModel):
    """A fine-tuned two-label transformer classifier loaded from local files.

    ``model_name`` names the encoder and tokenizer, ``weights_path`` the
    fine-tuned state dict. Texts are encoded with start and end tokens,
    truncated to ``max_length`` and padded to the longest text of each batch.
    Requires ``torch`` and ``transformers`` on every executor.
    """

    def __init__(self, model_name: str, weights_path: str, max_length: int = 256, batch_size: int = 32):
        self.model_name = model_name
        self.weights_path = weights_path
        self.max_length = max_length
        self.batch_size = batch_size

    def key(self) -> str:
        return f"transformer:{self.model_name}:{self.weights_path}"

    def load(self):
        import torch
        from transformers import AutoModelForSequenceClassification, AutoTokenizer

        tokenizer = AutoTokenizer.from_pretrained(self.model_name)
        model = AutoModelForSequenceClassification.from_pretrained(self.model_name, num_labels=2)
        model.load_state_dict(torch.load(self.weights_path, map_location="cpu"))
        model.eval()
        max_length = self.max_length

        def predict(texts: list[str]) -> np.ndarray:
            enc = tokenizer(
                texts, add_special_tokens=True, padding="longest", truncation=True,
                max_length=max_length, return_attention_mask=True, return_tensors="pt",
            )
            with torch.inference_mode():
                out = model(enc["input_ids"], attention_mask=enc["attention_mask"])
            return out.logits.detach().cpu().numpy().astype(float)

        return predict
