"""Mine hard negatives: rows of another label that score nearly as high against an anchor as its positives.

Scores are exact integer inner products. Components become integers and are biased to be non-negative, so the
components of several candidates fit into separate fields of one wide integer. One multiplication by an
anchor's component then serves all of them, the fields never run into each other, and taking the bias off
each field's sum leaves the exact scores. The wide integers are doubles while a sum stays below 2**53, which a
matrix product adds without rounding, and Python integers for vectors with larger components.

Anchors and candidates are dealt into shards of bounded size, and every pair of shards is one task. Each
task returns only its best rows by anchor, so little comes together at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stage

SCALE = 256
_SHARD_ROWS = 16384
_AT_ONCE = 64    # anchors scored together within a task
_EXACT_BITS = 53
_LONG = (1 << 63) - 1


def integers(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """floor(256 * x) of each component, a row for each vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = lists.value_lengths().to_numpy()
    x = np.zeros((len(lists), lengths.max(initial=0)))
    x[np.arange(x.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    if np.abs(x).max(initial=0) < 1 << 40:
        return np.floor(SCALE * x)
    return np.vectorize(lambda v: SCALE * floor(v) + floor(SCALE * (v % 1)), otypes=[object])(x)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> Callable[[slice], np.ndarray]:
    """Exact inner products of integer rows: a function from a slice of the anchors to their scores."""
    dim, n = max(anchors.shape[1], candidates.shape[1], 1), len(candidates)
    bias_a, bias_c = (int(np.abs(x).max(initial=0)) for x in (anchors, candidates))
    width = (dim * 2 * bias_a * 2 * bias_c).bit_length() + 1
    fields = max(1, _EXACT_BITS // width)
    exact = width <= _EXACT_BITS and anchors.dtype == candidates.dtype == np.float64
    number, whole = (np.float64, np.int64) if exact else (object, object)

    def prepared(x: np.ndarray) -> np.ndarray:
        x = np.pad(x, ((0, 0), (0, dim - x.shape[1])))
        return x if x.dtype == number else x.astype(np.int64).astype(object)

    a, c = prepared(anchors), prepared(candidates)
    rows = -(-n // fields)
    wide = np.zeros((rows, dim), number)
    for field in range(fields):
        part = c[field * rows:(field + 1) * rows] + bias_c
        wide[:len(part)] += part * (1 << field * width)
    # sum((a + A) * (c + C)) = sum(a * c) + C * sum(a + A) + A * sum(c)
    off_c = bias_a * c.sum(1).astype(whole)

    def scores(which: slice) -> np.ndarray:
        own = a[which] + bias_a
        sums = (own @ wide.T).astype(whole)
        apart = np.concatenate([sums >> field * width & (1 << width) - 1 for field in range(fields)], 1)[:, :n]
        unbiased = apart - bias_c * own.sum(1).astype(whole)[:, None] - off_c
        return np.clip(unbiased, -_LONG, _LONG).astype(np.int64)

    return scores


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row, the places of its ``most`` highest allowed scores, ties by smaller id."""
    for row in np.flatnonzero(allowed.any(1)):
        places = np.flatnonzero(allowed[row])
        if len(places) > most:
            least = np.partition(scores[row, places], -most)[-most]
            places = places[scores[row, places] >= least]
        yield row, places[np.lexsort((ids[places], -scores[row, places]))[:most]]


_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVES = pa.schema([*_POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _positives(anchors: pa.Table, candidates: pa.Table, most: int) -> Iterator[pa.Table]:
    ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
    own_ids, own_labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    score = packed_scores(integers(anchors["vector"]), integers(candidates["vector"]))
    for at in range(0, len(anchors), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        scores = score(part)
        allowed = (labels == own_labels[part, None]) & (ids != own_ids[part, None])
        for row, places in _best(scores, ids, allowed, most):
            yield pa.table([np.full(len(places), own_ids[at + row]), ids[places], scores[row, places]], schema=_POSITIVES)


def _negatives(anchors: pa.Table, candidates: pa.Table, most: int, low: int, high: int) -> Iterator[pa.Table]:
    ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
    own_ids, own_labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
    score = packed_scores(integers(anchors["vector"]), integers(candidates["vector"]))
    positives = anchors["positives"].to_pylist()
    for at in range(0, len(anchors), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        scores = score(part)
        other = labels != own_labels[part, None]
        for nth in range(max(map(len, positives[part]), default=0)):
            # Smallest and largest whole scores with low * positive <= 100 * score <= high * positive.
            found = [p[nth] if nth < len(p) else None for p in positives[part]]
            least, top = (np.array([limit(p["positive_score"]) if p else gone for p in found]) for limit, gone in
                          ((lambda s: -(-low * s // 100), _LONG), (lambda s: high * s // 100, -_LONG)))
            allowed = other & (scores >= least[:, None]) & (scores <= top[:, None])
            for row, places in _best(scores, ids, allowed, most):
                n, p = len(places), found[row]
                yield pa.table([np.full(n, own_ids[at + row]), np.full(n, p["positive_id"]), np.full(n, p["positive_score"]),
                                ids[places], scores[row, places]], schema=_NEGATIVES)


def _search(anchors: DataFrame, candidates: DataFrame, shards: tuple[int, int], schema: pa.Schema, ddl: str,
            find: Callable[[pa.Table, pa.Table], Iterator[pa.Table]]) -> DataFrame:
    """``find`` over every pair of an anchor shard and a candidate shard."""

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        # Shard numbers of both sides need the same type, or equal pairs would hash to different partitions.
        shard = F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.lit(n)).cast("int").alias(own)
        # New names for the same columns, since both sides come from one table.
        return rows.select(*[F.col(c).alias(c) for c in rows.columns], shard,
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def run(own: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(find(own, rows)) if len(own) and len(rows) else []
        return pa.concat_tables(found) if found else schema.empty_table()

    tiles = (dealt(anchors, "a", shards[0], "c", shards[1]), dealt(candidates, "c", shards[1], "a", shards[0]))
    return tiles[0].groupBy("a", "c").cogroup(tiles[1].groupBy("a", "c")).applyInArrow(run, ddl)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """Ranked hard negatives of the anchors among rows with ``vec_id``, ``label`` and ``embedding``.

    An anchor's positives are the ``positives`` best other rows of its label. For each, the result has the
    ``negatives`` best rows of other labels whose score is between ``low`` and ``high`` percent of the positive's.
    Higher scores come first, ties by smaller id. An anchor without positives or suitable negatives has no rows.

    Rows with a null id, label, vector or component, or a component that isn't finite, take no part. Missing
    components of shorter vectors count as zero. Of rows with the same id, the one with the smallest label and
    vector counts. Scores beyond 64 bits count as the nearest long. Other columns are ignored.
    """
    proper = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stage(rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(proper, F.lit(False)))
                 .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
                         is_anchor.alias("is_anchor"))
                 .groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").alias("vector"), "is_anchor")).alias("row"))
                 .select("vec_id", "row.*"), "hard-negatives")
    n, own = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    shards = max(1, -(-own // _SHARD_ROWS)), max(1, -(-n // _SHARD_ROWS))
    candidates, anchors = rows.drop("is_anchor"), rows.where("is_anchor").drop("is_anchor")

    def first(found: DataFrame, keys: list[str], score: str, by: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), by)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = first(_search(anchors, candidates, shards, _POSITIVES, "anchor_id long, positive_id long, positive_score long",
                         lambda a, c: _positives(a, c, positives)), ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search(anchors.join(near, "vec_id"), candidates, shards, _NEGATIVES,
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
                    lambda a, c: _negatives(a, c, negatives, low, high))
    ranked = first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
