"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The model is trained with FTRL-proximal updates: every weight has its own
learning rate, and the L1 penalty keeps all but the telling n-grams at exactly
zero, so the weights are few and travel to every executor.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
#: Lengths of the stems of a word.
STEMS = (4, 6, 8)
_WORD = re.compile(r"[^\W\d_]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "u8")


class _Hashes(dict):
    """Hashes of a word and its stems, remembered for frequent words."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= 200_000:
            self.clear()
        self[word] = hashes = np.array([zlib.crc32(word[:end].encode()) for end in (None, *STEMS)], "u8").tobytes()
        return hashes


_hashes = _Hashes()


def features(text: str | None) -> np.ndarray:
    """Hashed words, pairs of neighbouring words and pairs with one word skipped; repeats included.

    Each word also counts by its stems, as one insult takes many endings.
    """
    found = b"".join(map(_hashes.__getitem__, _WORD.findall((text or "").lower())))
    hashes = np.frombuffer(found, "u8").reshape(-1, 1 + len(STEMS))
    words = hashes[:, 0]
    pairs = words[:-1] * _MIX[0] + words[1:] * _MIX[1]
    skips = words[:-2] * _MIX[1] + words[2:] * _MIX[2]
    return (np.concatenate([words * _MIX[0], pairs, skips, hashes[:, 1:].ravel() * _MIX[2]]) >> np.uint64(64 - BITS)).astype("i4")


class Model:
    """Weights of the n-grams that matter, and the intercept."""

    def __init__(self, index: np.ndarray, weight: np.ndarray, intercept: float):
        self.index, self.weight, self.intercept = index, weight, intercept

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        dense = np.zeros(1 << BITS)
        dense[self.index] = self.weight

        def score(text: str | None) -> float:
            found = features(text)
            found = np.unique(found[dense[found] != 0])
            return float(1 / (1 + np.exp(-np.clip(dense[found].sum() + self.intercept, -500, 500))))

        return score


def train_ftrl(
    examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.05, epochs: int = 5
) -> Model:
    """FTRL-proximal logistic regression on sets of feature indexes and 0/1 labels."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        # The last entry is the intercept, which carries no L1 penalty.
        slack = np.where(at == 1 << BITS, 0, l1)
        own = z[at]
        return np.where(np.abs(own) <= slack, 0, (np.sign(own) * slack - own) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            index, label = examples[k]
            at = np.append(index, 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    w = weights(np.arange((1 << BITS) + 1))
    index = np.flatnonzero(w[:-1])
    return Model(index, w[index], float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, most: int = 5000) -> Model:
    """Fit the model on at most ``most`` documents of each label, spread over the table.

    ``labels`` has doc_id and toxic (0 or 1). Documents whose label is null or
    contradicted by another row are not used. If one label is sampled more
    densely than the other, the intercept is put right afterwards. Without any
    label every text scores one half.
    """
    agreed = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("top"))
    agreed = agreed.where("toxic = top").select("doc_id", "toxic")
    share = {row.toxic: min(1.0, most / row["count"]) for row in agreed.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    picked = agreed.where(place < F.when(F.col("toxic") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(text)).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "toxic"])

    # The sample's labels are few, so they are broadcast and the texts stay where they are.
    sample = documents.select("doc_id", "text").join(F.broadcast(picked.limit(3 * most)), "doc_id").select("text", F.col("toxic").cast("int"))
    rows = sample.mapInArrow(extract, "features binary, toxic int").limit(3 * most).collect()
    examples = sorted((bytes(row.features), row.toxic) for row in rows)
    model = train_ftrl([(np.frombuffer(raw, "i4"), label) for raw, label in examples])
    if len(share) == 2:
        model.intercept -= float(np.log(share[1] / share[0]))
    return model


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and toxicity score (0 to 1) of every whole text; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([of(text) for text in batch.column(1).to_pylist()], pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([of(text) < threshold for text in batch.column(at).to_pylist()], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
