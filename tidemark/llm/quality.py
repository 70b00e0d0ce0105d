"""Text quality from compression: how much better good text primes the compressor than bad text.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled bad.
Every document is compressed whole with each of them. The difference of the two sizes per byte,
the mean size per byte and the length go into a logistic curve fitted on labelled documents,
which turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

_LEVEL = 3
_DICTIONARY_BYTES = 112 << 10
_PIECE_CHARS = 4000


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(samples)[-_DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False)


def compression_features(text: str | Column, bad: bytes, good: bytes) -> Column:
    """(difference, mean size, log length) of each text; null counts as empty."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_bad, by_good = _compressor(bad), _compressor(good)
        for batch in batches:
            out = []
            for value in batch:
                raw = (value.as_py() or "").encode()
                b, g, n = len(by_bad.compress(raw)), len(by_good.compress(raw)), len(raw)
                out.append([(b - g) / (n + 16), (b + g) / 2 / (n + 16), float(np.log1p(n))])
            yield pa.array(out, pa.list_(pa.float64()))

    measure.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measure, "array<double>")(text)


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and a logistic curve: intercept and one weight for each feature."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def score(self, text: str | Column) -> Column:
        """Probability that a text is good, from 0 to 1; empty and null texts get one too."""
        if not (self.bad and self.good):
            return F.lit(self.weights[0])
        features = compression_features(text, self.bad, self.good)
        terms = F.zip_with(features, F.array(*map(F.lit, self.weights[1:])), lambda x, w: x * w)
        line = F.aggregate(terms, F.lit(float(self.weights[0])), lambda a, b: a + b)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-line))


def _fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 40) -> tuple[float, ...]:
    """Weights in the units of ``x``, by Newton's method with a small ridge."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - mean) / scale]
    w = np.zeros(z.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        ridge = np.r_[1e-6, np.full(len(w) - 1, 1e-1)]
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
    weights = w[1:] / scale
    return (float(w[0] - weights @ mean), *map(float, weights))


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_rows: int = 4000,
                curve_rows: int = 12000) -> CompressionClassifier:
    """Train on documents (doc_id, text) with labels (doc_id, quality 0 or 1).

    The fit uses a bounded sample of the labelled rows, picked by a hash of the id: a piece of up to
    4,000 characters from each of ``dictionary_rows`` documents of each class for the dictionaries, and the
    features of ``curve_rows`` other documents for the curve. Rows with a null label are left out.
    With one class only, the score is that class everywhere; without labels it is 0.5.
    """
    labelled = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
                .withColumn("pick", F.xxhash64("doc_id", F.lit("quality"))))
    samples, curve = {}, []
    for quality in (0, 1):
        own = labelled.where(F.col("quality") == quality)
        ids = own.orderBy("pick").limit(dictionary_rows)
        at = F.pmod("pick", F.greatest(F.length("text") - _PIECE_CHARS, F.lit(0)) + 1).cast("int") + 1
        pieces = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")
                  .select("pick", F.substring(F.col("text"), at, F.lit(_PIECE_CHARS)).alias("piece")))
        samples[quality] = [r.piece.encode() for r in sorted(pieces.collect())]
    if not (any(samples[0]) and any(samples[1])):
        return CompressionClassifier(b"", b"", (1.0 if samples[1] else 0.0 if samples[0] else 0.5,))
    bad, good = _dictionary(samples[0]), _dictionary(samples[1])
    # The end of the hash order: disjoint from the dictionary rows unless there are few labels.
    ids = labelled.orderBy(F.desc("pick")).limit(curve_rows)
    curve = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
             .select("quality", compression_features("text", bad, good).alias("x")).collect())
    curve.sort()
    return CompressionClassifier(bad, good, _fit_logistic(np.array([r.x for r in curve]),
                                                          np.array([r.quality for r in curve], float)))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score and decision for every document, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out(2, 4)))
    scored = docs.select("doc_id", held_out(2, 4).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
