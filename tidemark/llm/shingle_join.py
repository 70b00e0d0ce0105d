"""Find near-duplicate documents: an exact similarity join on word shingles, and its components.

The shingles of a document are put in one global order, rare ones first. Two documents whose sets
overlap enough must then share a shingle among the first few of each, and documents whose first
shingles are common use more of them and have to share correspondingly more (adaptive prefixes).
The further down a document's order a shared shingle stands, the smaller a partner must be that meets it
there first, so each shingle also says which sizes it can reach. Only pairs that pass are compared in full.

Documents with equal sets form a class and take part once. In a group of classes that share a
shingle, each is first compared with a few leads of the group only, in two turns with different leads.
Half of the leads are central: they have few shingles of their own, as the original of edited copies has.
What that connects needs no further pair, so the work for a large group of near copies grows with its
size. Pairs still apart after that are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.sequences import hash_runs, hash_words, mix, text_chunks, words_of
from tidemark.operators.components import connected_components
from tidemark.session import stage
from tidemark.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
_CHUNK_BYTES = 8 << 20
_COMMON_SHARE = 0.005    # of the documents of a chunk, from which a shingle is reported as common
_COMMON_SHINGLES = 200_000
_MOST_SHARED = 4
_TURNS, _LEADS = 2, 4
_BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, words in lower case; a shorter text is one shingle."""
    words = words_of(text, lower=True)
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(hash_runs(hash_words(words), min(SHINGLE_WORDS, len(words))) + np.uint64(min(len(words), 5)))


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of some slots, in four bits: one slot for two to four shingles."""
    slots = 1 << max(1, (len(shingles) // 2).bit_length() - 1)
    counts = np.minimum(np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots), 15).astype(np.uint8)
    return (counts[::2] << 4 | counts[1::2]).tobytes()


def _counts(sketch: bytes) -> np.ndarray:
    both = np.frombuffer(sketch, np.uint8)
    return np.stack([both >> 4, both & 15], 1).ravel().astype(np.int64)


def _describe(docs: DataFrame) -> DataFrame:
    """A row for each document with its class, size and sketch, and rows for shingles common in a chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, _CHUNK_BYTES):
                sets = [shingle_set(t) for t in chunk["text"].to_pylist()]
                sketches = [_sketch(s) for s in sets]
                values, n = np.unique(np.concatenate(sets), return_counts=True)
                common = n >= max(4, _COMMON_SHARE * len(sets))
                size = [len(s) for s in sets]
                own = [xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets]
                more = int(common.sum())
                yield pa.RecordBatch.from_arrays([
                    pa.array([*chunk["doc_id"].to_pylist(), *[None] * more], pa.int64()),
                    pa.array([*chunk["row"].to_pylist(), *[None] * more], pa.int64()),
                    pa.array([*own, *values[common].view(np.int64).tolist()], pa.int64()),
                    pa.array([*size, *n[common].tolist()], pa.int64()),
                    pa.array([*sketches, *[None] * more], pa.binary())], ["doc_id", "row", "key", "n", "sketch"])

    return docs.mapInArrow(run, "doc_id long, row long, key long, n long, sketch binary")


class _Order:
    """The global order of shingles: by how common they are, then by a hash."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        by = np.argsort(shingles)
        self.shingles, self.counts = shingles[by], counts[by]

    def prefix(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first shingles of a set as numbers in the global order, and their packed ``info``.

        A partner must share ``share`` shingles. If the last of these stands at a position, the overlap is
        at most ``share - 1`` plus what follows from there, which bounds the size of the partner.
        """
        n = len(shingles)
        counts = np.ones(n)
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            counts = np.where(self.shingles[at] == shingles, self.counts[at], 1)
        rank = np.minimum(np.log2(counts) * 2, 63).astype(np.uint64)
        tokens = rank << np.uint64(57) | mix(shingles) >> np.uint64(7)
        order = np.argsort(tokens)
        overlap = -(-n * LEAST_PERCENT // 100)
        first = counts[order[:n - overlap + 1]]
        share = min(1 + int(np.log10(first.mean())), _MOST_SHARED, overlap)
        most = n + share - 1 - np.arange(n - overlap + share)
        reach = -(-((100 + LEAST_PERCENT) * most // LEAST_PERCENT - n) * 256 // n)
        centre = int(255 * (first > 1).mean())
        return tokens[order[:len(most)]], n << 20 | np.clip(reach, 0, 342) << 11 | centre << 3 | share


def _shared_shingles(docs: DataFrame, order: _Order, buckets: int) -> DataFrame:
    """(token, class, info): prefix shingles that several classes have.

    ``info`` holds the size of the class's set, nine bits for the largest partner that the shingle can reach
    (in 256ths of that size, rounded up), eight for how central the class is (the part of its first shingles
    that is common), and three for how many it must share.
    """
    order = docs.sparkSession.sparkContext.broadcast(order)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, _CHUNK_BYTES):
                seen, tokens, infos, owns = set(), [], [], []
                for text in chunk["text"].to_pylist():
                    shingles = shingle_set(text)
                    own = xxh3_64_intdigest(shingles.tobytes()) >> 1
                    if len(shingles) and own not in seen:
                        seen.add(own)
                        prefix, info = order.value.prefix(shingles)
                        tokens.append(prefix)
                        infos.append(info)
                        owns.append(own)
                if not tokens:
                    continue
                token = np.concatenate(tokens)
                own = np.repeat(np.array(owns, np.int64), [len(t) for t in tokens])
                bucket = (token % np.uint64(buckets)).astype(np.int32)
                by = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[by], return_index=True)
                edges = pa.array([*starts, len(by)], pa.int32())
                columns = [token.view(np.int64), own, np.concatenate(infos)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), *(pa.ListArray.from_arrays(edges, pa.array(c[by])) for c in columns)],
                    ["bucket", "token", "class", "info"])

    def meet(table: pa.Table) -> pa.Table:
        token, own, info = (table[c].combine_chunks().flatten().to_numpy() for c in ("token", "class", "info"))
        by = np.lexsort([own, token])
        by = by[np.concatenate([[True], (np.diff(token[by]) != 0) | (np.diff(own[by]) != 0)])]
        _, first, group = np.unique(token[by], return_index=True, return_inverse=True)
        size = info[by] >> 20
        smallest = np.minimum.reduceat(size, first)[group]
        by, group = (v[size * (info[by] >> 11 & 511) >= smallest * 256] for v in (by, group))
        by = by[np.bincount(group)[group] > 1]
        return pa.table({"token": token[by], "class": own[by], "info": info[by]})

    return (docs.select("text").mapInArrow(split, "bucket int, token array<long>, class array<long>, info array<long>")
            .groupBy("bucket").applyInArrow(meet, "token long, class long, info long"))


def _set_size(info: str) -> Column:
    return F.shiftright(info, 20)


def _reaches(info: str, other: str) -> Column:
    """Whether a shingle can be among the first shared ones with a partner of the other size."""
    return _set_size(info) * F.shiftright(info, 11).bitwiseAND(511) >= _set_size(other) * 256


def _candidates(x: DataFrame, y: DataFrame) -> DataFrame:
    """Pairs (a, b) of different parts that share enough shingles within reach of each other's size."""
    near = (F.col("x.token") == F.col("y.token")) & (F.col("a") < F.col("b")) & (F.col("a_part") != F.col("b_part"))
    near &= _reaches("a_info", "b_info") & _reaches("b_info", "a_info")
    share = F.least(*(F.col(c).bitwiseAND(7) for c in ("a_info", "b_info")))
    return (x.alias("x").join(y.alias("y"), near).groupBy("a", "b", share.alias("need"))
            .agg(F.count(F.lit(1)).alias("shared")).where("shared >= need").select("a", "b"))


@lru_cache(maxsize=64)
def _unpacked(packed: bytes) -> np.ndarray:
    return shingle_set(zstandard.ZstdDecompressor().decompress(packed).decode())


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = _unpacked(x.as_py()), _unpacked(y.as_py())
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= LEAST_PERCENT * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


_similar.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _may_be_similar(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    """False where the sketches alone show that two sets differ too much.

    Each shingle that only one set has changes one count by one at most, so the counts differ by no more than the sets.
    """
    out = []
    for x, y, n, m in zip(a, b, n_a.to_pylist(), n_b.to_pylist(), strict=True):
        x, y = (_counts(v.as_py()) for v in (x, y))
        while len(x) != len(y):  # halve the larger sketch
            x, y = (v if len(v) < max(len(x), len(y)) else v[:len(v) // 2] + v[len(v) // 2:] for v in (x, y))
        both = (n + m - int(np.abs(x - y).sum())) // 2
        out.append(100 * both >= LEAST_PERCENT * (n + m - both))
    return pa.array(out, pa.bool_())


_may_be_similar.__annotations__ = dict.fromkeys(["a", "b", "n_a", "n_b", "return"], pa.Array)


def _pack(text: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.array([compress(value.as_py().encode()) for value in text], pa.binary())


_pack.__annotations__ = {"text": pa.Array, "return": pa.Array}


def _with_sides(pairs: DataFrame, classes: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs with ``columns`` of both classes."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _named(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes that staged pairs name. Only these are sent to the pairs."""
    named = stage(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "shingle-join")
    return classes.join(bounded(named), "class", "left_semi")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough, counted exactly where sketches leave that open."""
    may = F.arrow_udf(_may_be_similar, "boolean")("sketch_a", "sketch_b", "n_a", "n_b")
    pairs = stage(pairs, "shingle-join")
    near = stage(_with_sides(pairs, _named(pairs, classes), ["sketch", "n"]).where(may).select("a", "b"), "shingle-join")
    # The text of one document for each class that is left.
    needed = stage(_named(near, classes).select("class", "row"), "shingle-join")
    texts = stage(docs.select("row", "text").join(bounded(needed), "row")
                  .select("class", F.arrow_udf(_pack, "binary")("text").alias("packed")), "shingle-join")
    if texts.count() > needed.count():  # rows that are repeated as a whole
        texts = stage(texts.dropDuplicates(["class"]), "shingle-join")
    same = F.arrow_udf(_similar, "boolean")("packed_a", "packed_b")
    return _with_sides(near, texts, ["packed"]).where(same).select("a", "b")


def _sizes_fit(x: Column, y: Column) -> Column:
    return F.least(x, y) * 100 >= F.greatest(x, y) * LEAST_PERCENT


def _nearest_leads(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs of classes with leads: the ones that share the largest part of the prefix shingles with them.

    Each shingle's group has a few leads in each turn: every other one is the most central class, with ties
    broken by a hash, and the rest are picked by a hash alone. A class gets one pair for each of them, and
    none with classes of its own part.
    """
    size = _set_size("info")
    centre = F.shiftright("info", 3).bitwiseAND(255)
    leads = [F.min(F.struct((F.lit(0) if k % 2 else -centre).cast("long").alias("far"),
                            F.xxhash64("class", F.lit(turn), F.lit(k)).alias("rank"), F.col("class").alias("a"),
                            F.col("part").alias("a_part"), size.alias("a_size"))) for k in range(_LEADS)]
    leads = placed.groupBy("token").agg(F.array(*leads).alias("leads"))
    pairs = placed.join(leads, "token").select("class", "part", size.alias("size"), F.posexplode("leads").alias("k", "lead")) \
        .select("class", "part", "size", "k", "lead.*")
    return (pairs.where((F.col("part") != F.col("a_part")) & _sizes_fit(F.col("size"), F.col("a_size")))
            .groupBy(F.col("class").alias("b"), "k", "a", (F.col("size") + F.col("a_size")).alias("sizes"))
            .agg(F.count(F.lit(1)).alias("n")).groupBy("b", "k")
            .agg(F.max_by("a", F.struct(F.col("n") / F.col("sizes"), F.col("a"))).alias("a")).select("a", "b").distinct())


def bounded(table: DataFrame) -> DataFrame:
    """A staged table of longs, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS else table


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents with ``doc_id`` and ``text``.

    Documents link when the intersection of their shingle sets is at least 75% of the union.
    ``component_id`` is the smallest id reachable over links, the document's own included. Null and
    empty texts link with nothing. Equal rows are copies; a null id takes part but is never smallest
    unless all are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    described = stage(_describe(docs), "shingle-join")
    known = described.where("row is not null")
    common = (described.where("row is null").groupBy("key").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "key").limit(_COMMON_SHINGLES).toPandas())
    order = _Order(common["key"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64))
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = stage(_shared_shingles(docs, order, buckets), "shingle-join")

    # One document for each class that shares anything.
    classes = known.join(shared.select(F.col("class").alias("key")).distinct(), "key", "left_semi")
    classes = stage(classes.groupBy(F.col("key").alias("class")).agg(F.min(F.struct("row", "n", "sketch")).alias("one"))
                    .select("class", "one.*"), "shingle-join")

    links, placed = None, shared.withColumn("part", F.col("class"))
    for turn in range(_TURNS):
        new = stage(_verified(_nearest_leads(placed, turn), classes, docs), "shingle-join")
        links = new if links is None else links.union(new)
        parts = bounded(connected_components(links, "a", "b"))
        placed = stage(shared.join(parts, F.col("class") == F.col("node"), "left").select(
            "token", "class", "info", F.coalesce("label", "class").alias("part")), "shingle-join")

    # Classes that share a shingle but are still apart: all their pairs.
    open_tokens = (placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                   .where("low != high").select("token"))
    apart = placed.join(open_tokens, "token", "left_semi")
    x, y = (apart.select("token", F.col("class").alias(c), F.col("info").alias(f"{c}_info"),
                         F.col("part").alias(f"{c}_part")) for c in "ab")
    more = stage(_verified(_candidates(x, y), classes, docs), "shingle-join")
    parts = connected_components(links.union(more), "a", "b")

    labelled = stage(known.join(bounded(parts), F.col("key") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("label", "key")).alias("part")),
        "shingle-join")
    smallest = labelled.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id"),
                                                                      F.count(F.lit(1)).alias("size"))
    several = stage(smallest.where("size > 1").drop("size"), "shingle-join")
    return labelled.join(bounded(several), "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
