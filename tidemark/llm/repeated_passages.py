"""Remove passages that occur more than once in a corpus, word for word.

A window is a run of consecutive words of one document. Its minimiser is the smallest hash among
the short word runs inside it, so equal windows have equal minimisers. Consecutive windows with the
same minimiser travel together, as one packed string, to the bucket of that minimiser, where sorting
finds the windows that occur more than once.

Windows repeated within one chunk of input are marked there, and only one copy of each travels on.
A passage that a third of the corpus shares therefore reaches its bucket once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.sequences import hash_runs, hash_words, mix, sliding_min, text_chunks, words_of
from tidemark.sources.tables import read_table

_MINIMISER_WORDS = 5
_CHUNK_BYTES = 8 << 20
_PACKED = pa.schema([("bucket", pa.int32()), ("packed", pa.binary()), ("row", pa.list_(pa.int64())),
                     ("start", pa.list_(pa.int32()))])
_PACKED_DDL = "bucket int, packed binary, row array<long>, start array<int>"
_RUNS = pa.schema([("row", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_RUNS_DDL = "row long, start int, end int"


def _windows(words: list[bytes], lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and position and order of all windows of texts laid end to end.

    The order sorts the windows by their hash. No window spans two texts.
    """
    hashes = hash_words(words)
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.flatnonzero(np.arange(len(words)) + k <= ends)
    order = np.argsort(hash_runs(hashes, k)[at], kind="stable")
    return hashes, at, order


def _repeats(hashes: np.ndarray, at: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window in ``order``: does it equal the one before it, and does it have an equal at all?"""
    same = np.ones(max(len(at) - 1, 0), bool)
    for which in (0, 1):
        ordered = hash_runs(hashes, k, which)[at][order]
        same &= ordered[1:] == ordered[:-1]
    edge = np.zeros(min(len(at), 1), bool)
    again = np.concatenate([edge, same])
    return again, again | np.concatenate([same, edge])


def _runs(rows: np.ndarray, starts: np.ndarray, k: int) -> pa.Table:
    """Windows as runs of covered words: overlapping ones of a row become one."""
    if not len(rows):
        return _RUNS.empty_table()
    order = np.lexsort([starts, rows])
    rows, starts = rows[order], starts[order]
    first = np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + k)])
    last = np.concatenate([first[1:], [True]])
    return pa.Table.from_arrays([pa.array(rows[first]), pa.array(starts[first].astype(np.int32)),
                                 pa.array((starts[last] + k).astype(np.int32))], schema=_RUNS)


def _fewest(at: np.ndarray, k: int) -> np.ndarray:
    """Of sorted window positions, enough to cover the same words."""
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    inside = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    return at[(inside % k == 0) | (np.diff(at, append=-2) != 1)]


def _pack(chunk: pa.RecordBatch, k: int, buckets: int, compressor: zstandard.ZstdCompressor) -> pa.RecordBatch:
    """The packed strings of a chunk by bucket; bucket -1 has the windows repeated inside the chunk."""
    texts = [words_of(t) for t in chunk["text"].to_pylist()]
    lengths = np.array([len(t) for t in texts])
    words = [w for t in texts for w in t]
    row = np.repeat(chunk["row"].to_numpy(), lengths)
    start = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes, at, order = _windows(words, lengths, k)
    if not len(at):
        return pa.RecordBatch.from_pylist([], _PACKED)
    again, repeated = _repeats(hashes, at, order, k)
    found = _fewest(np.sort(at[order[repeated]]), k)
    stay = np.ones(len(at), bool)
    stay[order[again]] = False
    minimisers = sliding_min(mix(hash_runs(hashes, _MINIMISER_WORDS)), k - _MINIMISER_WORDS + 1)[at][stay]
    at = at[stay]
    # Positions of texts laid end to end jump by k at least between texts, so runs stay in one text.
    first = np.concatenate([[True], (minimisers[1:] != minimisers[:-1]) | (at[1:] != at[:-1] + 1)])
    last = np.concatenate([first[1:], [True]])
    begin, end, bucket = at[first], at[last] + k, (minimisers[first] % np.uint64(buckets)).astype(np.int32)
    by_bucket = np.argsort(bucket, kind="stable")
    begin, end, bucket = begin[by_bucket], end[by_bucket], bucket[by_bucket]
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    strings = [b" ".join(words[b:e]) for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
    packed = [compressor.compress(b"\n".join(strings[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(edges, edges[-1] + len(found)), pa.int32()),
                                        pa.array(values, kind))

    return pa.RecordBatch.from_arrays([
        pa.array(np.append(bucket[edges[:-1]], -1), pa.int32()), pa.array([*packed, b""], pa.binary()),
        lists(np.concatenate([row[begin], row[found]]), pa.int64()),
        lists(np.concatenate([start[begin], start[found]]), pa.int32())], schema=_PACKED)


def _count(table: pa.Table, k: int) -> pa.Table:
    """Covered runs of words of all windows that occur more than once in one bucket."""
    row, start = (table[c].combine_chunks().flatten().to_numpy() for c in ("row", "start"))
    if table["bucket"][0].as_py() < 0:
        return _runs(row, start, k)
    decompress = zstandard.ZstdDecompressor().decompress
    strings = [s.split() for p in table["packed"] for s in decompress(p.as_py()).split(b"\n")]
    lengths = np.array([len(s) for s in strings])
    hashes, at, order = _windows([w for s in strings for w in s], lengths, k)
    found = at[order[_repeats(hashes, at, order, k)[1]]]
    ends = np.cumsum(lengths)
    string = np.searchsorted(ends, found, "right")
    return _runs(row[string], start[string] + found - (ends - lengths)[string], k)


def repeated_runs(docs: DataFrame, k: int = 35, buckets: int | None = None) -> DataFrame:
    """(row, start, end): runs of words covered by windows of ``k`` words that occur more than once.

    ``docs`` has ``row``, a long that names the text, and ``text``. Runs may overlap. The number of
    ``buckets`` sets the memory of a task; it follows spark.sql.shuffle.partitions by default.
    """
    buckets = buckets or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for chunk in text_chunks(batch, _CHUNK_BYTES):
                yield _pack(chunk, k, buckets, compressor)

    # The windows of bucket -1 are done and may go to any task, the others to that of their bucket.
    spread = F.when(F.col("bucket") >= 0, F.col("bucket")).otherwise(-1 - F.pmod(F.hash("row"), F.lit(buckets)))
    packed = docs.select("row", "text").mapInArrow(pack, _PACKED_DDL).withColumn("bucket", spread)
    return packed.groupBy("bucket").applyInArrow(lambda table: _count(table, k), _RUNS_DDL)


def _kept_words(text: Column, runs: Column) -> Column:
    """(n_words, kept): the word count of a text and what is left of it, joined by single spaces."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, covered in batches:
            out = []
            for value, spans in zip(texts, covered, strict=True):
                words, kept, at = words_of(value.as_py()), [], 0
                for span in spans.as_py() or ():
                    kept += words[at:span["start"]]
                    at = max(at, span["end"])
                kept += words[at:]
                out.append({"n_words": len(words), "n_kept": len(kept), "kept": b" ".join(kept).decode()})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("n_kept", pa.int64()), ("kept", pa.string())]))

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "struct<n_words:long,n_kept:long,kept:string>")(text, runs)


def remove_repeated_passages(docs: DataFrame, k: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for documents with ``doc_id`` and ``text``.

    Every word goes that lies in a window of ``k`` words whose sequence also starts anywhere else in
    the input, the same document included. Null, empty and short texts lose nothing. Equal rows are
    copies of each other. Ids may be null or repeated; columns other than these two are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    runs = (repeated_runs(docs, k).distinct().groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")))
    done = docs.join(runs, "row", "left").select("doc_id", _kept_words(F.col("text"), F.col("runs")).alias("t"))
    return done.select("doc_id", "t.n_words", (F.col("t.n_words") - F.col("t.n_kept")).alias("n_removed"), "t.kept")


def remove_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document without repeated passages."""
    done = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
