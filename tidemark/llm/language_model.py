"""Score documents with prediction by partial matching, next to a smoothed word model.

The byte model is a trie of contexts of up to four bytes, counted over the training documents. A
context predicts the bytes that followed it by their counts and keeps a share for an escape, as large
as the number of different bytes seen. An escape passes on to the next shorter context, from which
the bytes already ruled out are excluded.

Neither the trie nor the word counts have a bound. Each chunk of documents asks for its own distinct
words, and for its own distinct runs of a context and the next byte. The requests meet by word and by the
last two bytes of the context, so all longer contexts with the same end are in one place, and the
answers go back by chunk. Only the counts of single bytes after single bytes are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.sequences import text_chunks, words_of
from tidemark.session import stage
from tidemark.sources.tables import read_table

_START, _END = 0xFE, 0xFF  # bytes that UTF-8 never has
_ORDER = 4
_CHUNK_BYTES = 12 << 20
_COUNTED_BYTES = 2 << 20
_SPREAD = 0x9E37   # odd, so that multiplying by it permutes 16-bit numbers
_END_TOKEN = xxh3_64_intdigest(b" ")  # no word has a space


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The run of context and next byte at each place, as a number, and where each text starts.

    The number has the context from its last byte back, then the next byte, so runs whose contexts end
    alike are neighbours in order; its first 16 bits are permuted to spread common ends. A text is
    preceded by start marks and followed by an end mark, which is predicted too.
    """
    raw = [(t or "").encode().lower() for t in texts]
    marks = bytes([_START]) * _ORDER
    b = np.frombuffer(b"".join(part for r in raw for part in (marks, r, bytes([_END]))), np.uint8).astype(np.int64)
    ends = (b[3:-1] << 8 | b[2:-2]) * _SPREAD & 0xFFFF
    grams = ends << 24 | b[1:-3] << 16 | b[:-4] << 8 | b[4:]
    sizes = np.array([len(r) + 1 for r in raw])
    starts = np.cumsum(sizes) - sizes
    # Runs that begin in one text and end in the next are left out.
    across = (starts[1:] + _ORDER * np.arange(1, len(raw)))[:, None] - np.arange(1, _ORDER + 1)
    return np.delete(grams, across.ravel()), starts


def _pair(grams: np.ndarray) -> np.ndarray:
    """The last byte of the context and the next byte."""
    return (grams >> 24) * pow(_SPREAD, -1, 1 << 16) & 0xFF00 | grams & 0xFF


def short_contexts(pairs: np.ndarray) -> np.ndarray:
    """Probabilities by last byte and next byte, from the counts of such pairs (256 x 256)."""
    known = np.full((1, 256), 1 / 255)
    known[0, _START] = 0  # never predicted
    for seen in (pairs.sum(0, keepdims=True), pairs):
        below = np.where(seen > 0, 0, known)
        left = below.sum(1, keepdims=True)
        escape = np.where(left > 0, (seen > 0).sum(1, keepdims=True), 0)
        total = seen.sum(1, keepdims=True) + escape
        known = np.where(total > 0, (seen + escape * below / np.where(left > 0, left, 1)) / np.maximum(total, 1), known)
    return known


def long_contexts(grams: np.ndarray, counts: np.ndarray, asked: np.ndarray, short: np.ndarray) -> np.ndarray:
    """log10 probability of each run in ``asked``, from the counts of all runs whose contexts end alike.

    ``grams`` are distinct. A byte seen after a context was also seen after its shorter ones, so the
    share that an escape excludes needs only the bytes seen.
    """
    out, below = short.reshape(-1)[_pair(asked)], short.reshape(-1)[_pair(grams)]
    if not len(grams):
        return np.log10(out)
    for drop in (16, 8, 0):  # contexts of two, three and four bytes
        own, at = np.unique(grams >> 8 + drop << 8 | grams & 0xFF, return_inverse=True)
        n = np.bincount(at, counts)
        first = np.zeros(len(own))
        first[at] = below
        contexts, of = np.unique(own >> 8, return_inverse=True)
        kinds, left = np.bincount(of), 1 - np.bincount(of, first)
        kinds_left = np.where(kinds < 255, kinds, 0)
        total = np.bincount(of, n) + kinds_left
        seen = n / total[of]
        escape = kinds_left / total / np.maximum(left, 1e-12)
        context = asked >> 8 + drop
        place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        out = np.where(contexts[place] == context, out * escape[place], out)
        run = context << 8 | asked & 0xFF
        place = np.minimum(np.searchsorted(own, run), len(own) - 1)
        out = np.where(own[place] == run, seen[place], out)
        below = seen[at]
    return np.log10(out)


_CHUNKS = pa.schema([
    ("chunk", pa.int64()), ("bucket", pa.int32()), ("words", pa.list_(pa.int64())), ("n", pa.list_(pa.int32())),
    ("grams", pa.list_(pa.int64())), ("gram_n", pa.list_(pa.int32())),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                                 ("n_bytes", pa.int64())]))), ("texts", pa.binary()), ("runs", pa.binary())])
_CHUNKS_DDL = ("chunk long, bucket int, words array<long>, n array<int>, grams array<long>, gram_n array<int>, "
               "docs array<struct<doc_id:long,held_out:boolean,n_tokens:long,n_bytes:long>>, texts binary, runs binary")


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words in order, the place of each token among them, and the number of tokens by text."""
    tokens = [[*map(xxh3_64_intdigest, words_of(t, lower=True)), _END_TOKEN] for t in texts]
    lengths = np.array([len(t) for t in tokens])
    flat = np.fromiter((x for t in tokens for x in t), np.uint64, lengths.sum())
    return *np.unique(flat, return_inverse=True), lengths


def _distinct_grams(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of all documents in order, and how often the training documents have each."""
    keys, counts = [], []
    for part in text_chunks(docs, _COUNTED_BYTES):
        grams, starts = _grams(part["text"].to_pylist())
        held = np.repeat(part["held_out"].to_numpy(zero_copy_only=False), np.diff(starts, append=len(grams)))
        key, n = np.unique(grams << 1 | held, return_counts=True)
        keys.append(key)
        counts.append(np.where(key & 1, 0, n))
    grams, at = np.unique(np.concatenate(keys) >> 1, return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int32)


def _chunk(docs: pa.RecordBatch, chunk: int, buckets: int) -> pa.RecordBatch:
    """One row that holds the documents, and one for each bucket of the chunk's distinct words and runs."""
    texts = docs["text"].to_pylist()
    words, index, lengths = _tokens(texts)
    held = docs["held_out"].to_numpy(zero_copy_only=False)
    n = np.bincount(index, np.repeat(~held, lengths), len(words)).astype(np.int32)
    grams, gram_n = _distinct_grams(docs)
    raw = [(t or "").encode() for t in texts]
    rows = [{"doc_id": i, "held_out": h, "n_tokens": m, "n_bytes": len(r)} for i, h, m, r in
            zip(docs["doc_id"].to_pylist(), held.tolist(), lengths.tolist(), raw, strict=True)]

    def dealt(values: np.ndarray, first: list[int]) -> pa.Array:
        # Sorted values fall into buckets in order, so answers can be put end to end.
        return pa.array([*np.searchsorted(values, np.array(first, values.dtype)), len(values), len(values)], pa.int32())

    by_word = dealt(words, [(b << 64) // buckets for b in range(buckets)])
    by_end = dealt(grams, [(b << 16) // buckets << 24 for b in range(buckets)])
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.RecordBatch.from_arrays([
        pa.array([chunk] * (buckets + 1)), pa.array([*range(buckets), -1], pa.int32()),
        pa.ListArray.from_arrays(by_word, pa.array(words.view(np.int64))), pa.ListArray.from_arrays(by_word, pa.array(n)),
        pa.ListArray.from_arrays(by_end, pa.array(grams)), pa.ListArray.from_arrays(by_end, pa.array(gram_n)),
        pa.array([None] * buckets + [rows], _CHUNKS.field("docs").type),
        pa.array([None] * buckets + [pack(b"".join(raw))], pa.binary()),
        pa.array([None] * buckets + [pack(np.diff(grams, prepend=0).tobytes())], pa.binary())], schema=_CHUNKS)


def _count_pairs(requests: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the training documents (256 x 256)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16)
        for batch in batches:
            total += np.bincount(_pair(batch["grams"].flatten().to_numpy()), batch["gram_n"].flatten().to_numpy(), 1 << 16)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs].astype(np.int64))], ["pair", "n"])

    rows = requests.select("grams", "gram_n").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect()
    out = np.zeros(1 << 16)
    for pair, n in rows:
        out[pair] = n
    return out.reshape(256, 256)


def _answer(requests: pa.Table, short: np.ndarray) -> pa.Table:
    """The summed count of every requested word of a bucket, and the log10 probability of every requested run.

    ``distinct`` counts the known words once.
    """
    def summed(values: str, n: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        values, n = (requests[c].combine_chunks() for c in (values, n))
        known, index = np.unique(values.flatten().to_numpy(), return_inverse=True)
        edges = pa.array(np.append(0, np.cumsum(pa.compute.list_value_length(values).to_numpy())), pa.int32())
        return known, index, np.bincount(index, n.flatten().to_numpy(), len(known)).astype(np.int64), edges

    _, index, total, edges = summed("words", "n")
    distinct = np.zeros(len(requests), np.int64)
    distinct[0] = (total > 0).sum()
    grams, gram_index, gram_total, gram_edges = summed("grams", "gram_n")
    logs = long_contexts(grams[gram_total > 0], gram_total[gram_total > 0], grams, short).astype(np.float32)
    return pa.table({"chunk": requests["chunk"], "bucket": requests["bucket"], "distinct": pa.array(distinct),
                     "counts": pa.ListArray.from_arrays(edges, pa.array(total[index])),
                     "gram_logs": pa.ListArray.from_arrays(gram_edges, pa.array(logs[gram_index]))})


def _sum_up(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Per document of a chunk, its number of known tokens, the sum of log10(count + 1), and its byte score."""
    docs = pa.Table.from_struct_array(chunk["docs"].combine_chunks().flatten())
    answers = answers.sort_by("bucket")
    counts, gram_logs = (answers[c].combine_chunks().flatten().to_numpy() for c in ("counts", "gram_logs"))
    unpack = zstandard.ZstdDecompressor().decompress
    raw, ends = unpack(chunk["texts"][0].as_py()), np.cumsum(docs["n_bytes"].to_numpy()).tolist()
    texts = [raw[a:b].decode() for a, b in zip([0, *ends], ends)]
    runs = np.cumsum(np.frombuffer(unpack(chunk["runs"][0].as_py()), np.int64))
    scores = []
    for part in text_chunks(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), _COUNTED_BYTES):
        grams, starts = _grams(part["text"].to_pylist())
        scores.append(np.add.reduceat(gram_logs[np.searchsorted(runs, grams)].astype(np.float64), starts))
    _, index, lengths = _tokens(texts)
    starts = np.cumsum(lengths) - lengths
    known = np.add.reduceat((counts > 0)[index].astype(np.int64), starts)
    logs = np.add.reduceat(np.log10(counts + 1.0)[index], starts)
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": docs["n_tokens"],
                     "score": np.concatenate(scores), "n_known": known, "logs": logs})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Language-model scores of documents with ``doc_id`` and ``text``, learnt where not ``held_out``.

    Tokens are lower-case words and one end for each text. ``base_score`` sums the log10 of their
    add-one smoothed shares of the training tokens, ``score`` is that of the byte model. A null text
    counts as empty, a null ``held_out`` as false. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_chunks(batch, _CHUNK_BYTES):
                yield _chunk(part, chunk, buckets)
                chunk += 1

    # Written once, since later steps refer to the chunks by number.
    chunks = stage(docs.mapInArrow(split, _CHUNKS_DDL), "language-model")
    requests = chunks.where("bucket >= 0").select("chunk", "bucket", "words", "n", "grams", "gram_n")
    short = spark.sparkContext.broadcast(short_contexts(_count_pairs(requests)))

    def answer(asked: pa.Table) -> pa.Table:
        return _answer(asked, short.value)

    answers = stage(requests.groupBy("bucket").applyInArrow(
        answer, "chunk long, bucket int, distinct long, counts array<long>, gram_logs array<float>"), "language-model")
    held = chunks.where("bucket < 0").select("chunk", "docs", "texts", "runs")
    sums = held.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "counts", "gram_logs").groupBy("chunk")).applyInArrow(
        _sum_up, "doc_id long, held_out boolean, n_tokens long, score double, n_known long, logs double")
    trained = F.aggregate("docs", F.lit(0).cast("long"),
                          lambda n, d: n + F.when(d["held_out"], 0).otherwise(d["n_tokens"]))
    tokens = held.agg(F.coalesce(F.sum(trained), F.lit(0))).first()[0]
    distinct = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                       (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1))))
                       .alias("base_score"), "score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; one of seven parts, by the checksum of the id, is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
