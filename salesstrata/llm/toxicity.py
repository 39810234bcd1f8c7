"""Toxicity scores from a chain of linear classifiers.

The chain predicts one category after another; each later model also sees the probabilities of the
earlier ones. During training those come from models that did not see the row (out of fold), as
they will for new texts. A text's features are the presence of words and of word beginnings
that are clearly more or less frequent in the category than elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstrata.llm.texts import LOWER, SpanHashes, distinct, flat_bytes, slices, word_spans

STEM_BYTES = 5


def present_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs: hashes of words and of their first bytes.

    With `wanted`, a sorted list, only those features, as positions in it.
    """
    data, offsets = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, counts = word_spans(data, offsets)
    hashes = SpanHashes(data)
    row = np.repeat(np.arange(len(texts)), np.diff(counts))
    features = np.concatenate((hashes.of(starts, ends), ~hashes.of(starts, np.minimum(ends, starts + STEM_BYTES)))) >> np.uint64(32)
    rows = np.concatenate((row, row))
    if wanted is not None:
        at = np.minimum(np.searchsorted(wanted, features), len(wanted) - 1)
        known = wanted[at] == features
        rows, features = rows[known], at[known].astype(np.uint64)
    pairs = distinct((rows.astype(np.uint64) << np.uint64(32)) | features)
    return (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(2**32 - 1)


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class LinearModel:
    """Logistic regression on the telling features and on the probabilities of earlier categories."""

    def __init__(self, rows, features, earlier, truth, telling: float = 4.0, steps: int = 200, penalty: float = 1e-5):
        """features: small whole numbers. telling: least deviation from the mean share, in standard errors."""
        every = np.bincount(features)
        yes = np.bincount(features, truth[rows])
        share = truth.mean()
        strength = np.abs(yes - every * share) / np.sqrt(np.maximum(every * share * (1 - share), 1))
        kept = (strength >= telling) & (every >= 5)
        self.wanted = np.flatnonzero(kept)
        rows, column = rows[kept[features]], (np.cumsum(kept) - 1)[features[kept[features]]]
        self.weights, self.chain, self.bias = np.zeros(len(self.wanted)), np.zeros(earlier.shape[1]), np.log((share + 1e-6) / (1 - share + 1e-6))
        squares = [np.zeros(len(self.weights)) + 1e-8, np.zeros(len(self.chain)) + 1e-8, 1e-8]
        for _ in range(steps):  # gradient steps, scaled per weight
            error = logistic(self.score(rows, column, earlier)) - truth
            slopes = [np.bincount(column, error[rows], minlength=len(self.weights)) / len(truth) + penalty * self.weights, earlier.T @ error / len(truth), error.mean()]
            squares = [s + g**2 for s, g in zip(squares, slopes)]
            self.weights, self.chain, self.bias = (w - 0.5 * g / np.sqrt(s) for w, g, s in zip((self.weights, self.chain, self.bias), slopes, squares))

    def score(self, rows, column, earlier) -> np.ndarray:
        return np.bincount(rows, self.weights[column], minlength=len(earlier)) + earlier @ self.chain + self.bias

    def predict(self, rows, features, earlier) -> np.ndarray:
        """Probability per text; rows, features: as `present_features` gives them."""
        if not len(self.wanted):
            return logistic(earlier @ self.chain + self.bias)
        at = np.minimum(np.searchsorted(self.wanted, features), len(self.wanted) - 1)
        known = self.wanted[at] == features
        return logistic(self.score(rows[known], at[known], earlier))


def fit_chain(rows, features, truths: np.ndarray, folds: int = 3) -> list[LinearModel]:
    """One model per column of `truths`, in order, each on out-of-fold probabilities of those before."""
    n = len(truths)
    vocabulary, features = np.unique(features, return_inverse=True)
    fold = np.random.RandomState(1).permutation(n) % folds
    earlier, models = np.zeros((n, 0)), []
    for truth in truths.T.astype(float):
        out_of_fold = np.zeros(n)
        for k in range(folds):
            taught = fold != k
            number = np.cumsum(taught) - 1
            inside = taught[rows]
            model = LinearModel(number[rows[inside]], features[inside], earlier[taught], truth[taught])
            out_of_fold[~taught] = model.predict(rows, features, earlier)[~taught]
        models.append(LinearModel(rows, features, earlier, truth))
        earlier = np.column_stack((earlier, out_of_fold))
    for model in models:
        model.wanted = vocabulary[model.wanted]
    return models


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 16_000) -> list[LinearModel]:
    """Fit a chain for the 0/1 columns `categories` of `labels` (doc_id and those).

    It learns from at most `sample` labelled documents with whole texts, chosen by a hash of the id.
    Rows with a null label or text are left out; without any other row there are no models.
    """
    some = labels.select("doc_id", *categories).dropna().orderBy(F.xxhash64("doc_id"), *categories).limit(sample)
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(some), "doc_id")

    def extract(batches):
        for batch in slices(batches):
            rows, features = present_features(batch.column("text"))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            blobs = [x.astype(np.uint32).tobytes() for x in np.split(features, cuts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in categories), pa.array(blobs, pa.binary())], names=[*categories, "features"])

    types = ", ".join(f"`{c}` int" for c in categories)
    taught = labelled.select("text", *(F.col(c).cast("int").alias(c) for c in categories)).mapInArrow(extract, f"{types}, features binary").toArrow()
    if not len(taught):
        return []
    each = [np.frombuffer(b.as_buffer(), np.uint32) for b in taught.column("features")]
    rows = np.repeat(np.arange(len(each)), [len(x) for x in each])
    return fit_chain(rows, np.concatenate(each).astype(np.uint64), np.column_stack([taught.column(c).to_numpy() for c in categories]))


def score(docs: DataFrame, models: list[LinearModel], categories: list[str], threshold: float = 0.4) -> DataFrame:
    """doc_id, the probability `<category>_score` of each category, and `<category>_pred` (0 or 1).

    Null and empty texts have no features and get the models' base rates. Without models, all are null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    names = [f"{c}_score" for c in categories]
    if not models:
        scored = docs.select("doc_id", *(F.lit(None).cast("double").alias(n) for n in names))
    else:
        wanted = np.unique(np.concatenate([m.wanted for m in models]))

        def predict(batches):
            for batch in slices(batches):
                earlier = np.zeros((batch.num_rows, 0))
                rows, features = present_features(batch.column("text"), wanted) if len(wanted) else (np.zeros(0, int), np.zeros(0, int))
                for model in models:
                    earlier = np.column_stack((earlier, model.predict(rows, wanted[features.astype(np.int64)], earlier)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(p) for p in earlier.T)], names=["doc_id", *names])

        schema = T.StructType([T.StructField("doc_id", T.LongType()), *(T.StructField(n, T.DoubleType()) for n in names)])
        scored = docs.mapInArrow(predict, schema)
    return scored.withColumns({f"{c}_pred": (F.col(f"{c}_score") >= threshold).cast("int") for c in categories})
