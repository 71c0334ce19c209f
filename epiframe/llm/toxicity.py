"""Toxicity scores from a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, stored, text_bytes

STEMS = (4, 5, 6)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chain: ``features`` are sorted names, ``weights`` has a row per category."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray  # one weight per feature
    earlier: np.ndarray  # weights of the earlier categories' log-odds
    bias: np.ndarray
    thresholds: np.ndarray


def word_features(data: np.ndarray) -> np.ndarray:
    """Names of the lower-cased words of a text and of their first 4, 5 and 6 bytes, each once."""
    data = _LOWER[data]
    start, end = rolling.word_spans(data)
    sums = rolling.byte_sums(data)
    found = [rolling.names(sums, start, end)]
    for size in STEMS:
        long = start[end - start >= size]
        found.append(rolling.names(sums, long, long + size) ^ np.uint64(size))
    return np.unique(np.concatenate(found))


def _log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Rows:
    """Documents as lists of feature numbers, with a few dense columns."""

    def __init__(self, indexes: list[np.ndarray], dense: np.ndarray):
        self.sizes = np.array([len(i) for i in indexes], np.int64)
        self.row = np.repeat(np.arange(len(indexes)), self.sizes)
        self.index = np.concatenate([*indexes, np.zeros(0, np.int64)]).astype(np.int64)
        self.dense = dense

    def margins(self, w: np.ndarray, v: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.row, w[self.index], len(self.sizes)) + self.dense @ v + bias


def _fit(rows: _Rows, y: np.ndarray, use: np.ndarray, n_features: int, penalty: float = 1.0,
         steps: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression by accelerated gradient steps, each weight scaled by how often it is used."""
    held = use.astype(np.float64)
    # These bounds on the curvature hold for all weights moving at once, so the steps cannot diverge.
    reach = held * (rows.sizes + np.abs(rows.dense).sum(axis=1) + 1) / 4
    curve = np.bincount(rows.index, reach[rows.row], n_features) + penalty
    dense_curve, total = np.abs(rows.dense).T @ reach + penalty, float(reach.sum())
    w, v, b = np.zeros(n_features), np.zeros(rows.dense.shape[1]), float(_log_odds(np.average(y, weights=held)))
    at = (w, v, b)
    for k in range(steps):
        error = (_sigmoid(rows.margins(*at)) - y) * held
        new = (at[0] - (np.bincount(rows.index, error[rows.row], n_features) + penalty * at[0]) / curve,
               at[1] - (rows.dense.T @ error + penalty * at[1]) / dense_curve, at[2] - error.sum() / total)
        pull = k / (k + 3)
        at = tuple(n + pull * (n - o) for n, o in zip(new, (w, v, b)))
        w, v, b = new
    return w, v, b


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on calling a document positive gives the best F1 score."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum()))
    best = int(np.argmax(f1))
    after = p[order[best + 1]] if best + 1 < len(p) else 0.0
    return float((p[order[best]] + after) / 2)


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], max_documents: int = 20_000,
          max_features: int = 2048, folds: int = 4) -> ToxicityModel:
    """Train the chain on at most ``max_documents`` labelled documents, drawn by a hash of their id.

    ``categories`` maps names to conditions on the columns of ``labels``, in
    chain order. Features are the words and word beginnings whose share of
    documents differs most between a category and the rest. Each category's
    model also sees the log-odds of the categories before it; for training,
    those come from models that did not see the document. Each category's
    threshold is the one with the best F1 score on such held-out predictions.
    A category without examples of both kinds never applies.
    """
    names = list(categories)
    drawn = (labels.where("doc_id is not null").select("doc_id", *[
        F.coalesce(c.cast("int"), F.lit(0)).alias(f"y{i}") for i, c in enumerate(categories.values())])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    # The broadcast side has at most max_documents short rows.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")
    columns = [f"y{i}" for i in range(len(names))]

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        each = [word_features(t) for t in text_bytes(batch.column("text"))]
        found, which = np.unique(np.concatenate(each), return_inverse=True)
        row = np.repeat(np.arange(len(each)), [len(e) for e in each])
        sums = {c: np.bincount(which, np.asarray(batch.column(c))[row], len(found)) for c in columns}
        return {"feature": pa.array(found.view(np.int64)), "n": pa.array(np.bincount(which).astype(float)),
                **{c: pa.array(v) for c, v in sums.items()}}

    total = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns]).first()
    found = (map_batches(sample, "feature long, n double, " + ", ".join(f"{c} double" for c in columns), count)
             .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *columns)]).where("n >= 3"))
    scores = []
    for c in columns:
        yes, all_ = float(total[c] or 0), float(total["n"])
        if 0 < yes < all_:
            share = F.col("n") / all_
            scores.append(F.abs(F.col(c) / yes - (F.col("n") - F.col(c)) / (all_ - yes))
                          / F.sqrt(share * (1 - share) * (1 / yes + 1 / (all_ - yes)) + 1e-12))
    if not scores:
        k = len(names)
        return ToxicityModel(tuple(names), np.zeros(0, np.uint64), np.zeros((k, 0)), np.zeros((k, k)),
                             np.full(k, -30.0), np.ones(k))
    found = stored(found, "toxicity-features")
    chosen = {r.feature for score in scores for r in  # an equal part for each category
              found.orderBy(score.desc(), "feature").limit(max_features // len(scores)).select("feature").collect()}
    features = np.sort(np.array(list(chosen), np.int64).view(np.uint64))

    def pick(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column("doc_id"), **{c: batch.column(c) for c in columns},
                "hits": pa.array([_hits(t, features).astype("<i4").tobytes()
                                  for t in text_bytes(batch.column("text"))], pa.binary())}

    rows = sorted(map_batches(sample, "doc_id long, " + ", ".join(f"{c} int" for c in columns) + ", hits binary",
                              pick).collect())
    indexes = [np.frombuffer(r.hits, "<i4") for r in rows]
    # By a hash, since labels may follow the order of the ids.
    fold = rolling.mix(np.array([r.doc_id for r in rows], np.int64).view(np.uint64)) % np.uint64(folds)
    k, n = len(names), len(features)
    weights, earlier, bias, thresholds = np.zeros((k, n)), np.zeros((k, k)), np.full(k, -30.0), np.ones(k)
    odds = np.zeros((len(rows), 0))
    for i, c in enumerate(columns):
        y = np.array([r[c] for r in rows], np.float64)
        data, held_out = _Rows(indexes, odds), np.zeros(len(rows))
        if 0 < y.sum() < len(y):
            for f in range(folds):
                held_out[fold == f] = _sigmoid(data.margins(*_fit(data, y, fold != f, n)))[fold == f]
            weights[i], earlier[i, :i], bias[i] = _fit(data, y, np.ones(len(y), bool), n)
            thresholds[i] = _best_threshold(held_out, y)
        odds = np.column_stack([odds, _log_odds(held_out)])
    return ToxicityModel(tuple(names), features, weights, earlier, bias, thresholds)


def _hits(data: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Numbers of the model's features that a text has."""
    found = word_features(data)
    at = np.minimum(np.searchsorted(features, found), max(0, len(features) - 1))
    return at[features[at] == found] if len(features) else at[:0]


def _judge(texts: pa.Array, model: ToxicityModel) -> tuple[list[np.ndarray], np.ndarray]:
    """Probabilities by category, each fed to the next, and whether the last category applies."""
    hits = [_hits(t, model.features) for t in text_bytes(texts)]
    odds, p = np.zeros((len(hits), 0)), []
    for i in range(len(model.categories)):
        p.append(_sigmoid(_Rows(hits, odds).margins(model.weights[i], model.earlier[i, :i], model.bias[i])))
        odds = np.column_stack([odds, _log_odds(p[-1])])
    return p, p[-1] >= model.thresholds[-1]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability of each category and whether the last one applies: doc_id, p_<category>..., toxic.

    Reads whole texts; null is empty. A row for each input row; extra columns
    are ignored, a null doc_id stays null.
    """
    def run(batch: pa.RecordBatch) -> dict[str, object]:
        p, toxic = _judge(batch.column("text"), model)
        return {"doc_id": batch.column("doc_id"), **{f"p_{c}": pa.array(v) for c, v in zip(model.categories, p)},
                "toxic": pa.array(toxic)}

    schema = "doc_id long, " + ", ".join(f"p_{c} double" for c in model.categories) + ", toxic boolean"
    return map_batches(docs.select("doc_id", "text"), schema, run)


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows to which the last category does not apply, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(~_judge(batch.column("text"), model)[1]))
    return docs.mapInArrow(run, docs.schema)


def default_categories() -> dict[str, Column]:
    """The categories of the labels table: junk first, since toxic text is rarely junk."""
    return {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
