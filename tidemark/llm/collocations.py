"""Find phrases whose words belong together, by counting all frequent phrases with dynamic itemset counting.

The corpus is dealt into a few shards, which are scanned in turn, again and again. Single words are counted from
the first shard on. A longer phrase is counted from the next shard on once the phrases without its first and
without its last word have both reached the threshold, and until it has seen every shard once. Phrases of all
lengths are thus counted in the same scans, and most phrases that are too rare are never counted.

The scans know which phrases have reached the threshold from a table of fixed size. It holds, for two slots by
phrase, the first step in which a phrase of that slot got there. Where phrases share slots, a longer phrase may be
counted though it is rare, but it always sees each shard once. So counts are exact however full the table is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.session import scratch_path, stage
from tidemark.sources.tables import read_table

MAX_WORDS = 4
_NEVER = 255
_MOST_SLOTS = 1 << 26
_CHUNK_BYTES = 8_000_000
_BREAK = b"\xff"  # a byte that UTF-8 never has
_LOWER_AND_BREAK = bytes(0xFF if chr(i) in ".,;:!?\n\x0b\x0c\r" else i + 32 if 65 <= i <= 90 else i for i in range(256))
_SPARK_SEED = 42  # of xxhash64
_TURN = 13        # bits by which a phrase's code is turned before the next word's code goes in

_CHUNKS = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary()), ("shard", pa.int32())])
_CHUNKS_DDL = "lang string, words binary, numbers binary, shard int"
_COUNTS = pa.schema([("phrase", pa.string()), ("since", pa.int32()), ("n", pa.int64())])
_COUNTS_DDL = "phrase string, since int, n long"


def _segments(text: str | None, most: int) -> Iterator[bytes]:
    """The text in lower case, cut at sentence marks into segments of about ``most`` bytes at the longest."""
    rest = (text or "").encode().translate(_LOWER_AND_BREAK)
    while len(rest) > most:
        cut = rest.rfind(_BREAK, 0, most)
        cut = cut if cut > 0 else rest.find(_BREAK, most)
        if cut < 0:
            break
        yield rest[:cut]
        rest = rest[cut + 1:]
    yield rest


def _turned(code: np.ndarray) -> np.ndarray:
    return code << np.uint64(_TURN) | code >> np.uint64(64 - _TURN)


def _reached(codes: np.ndarray, first_step: np.ndarray) -> np.ndarray:
    """The step in which the phrase of each code reached the threshold, or ``_NEVER``."""
    slots = np.uint64(len(first_step) - 1)
    return np.maximum(first_step[codes & slots], first_step[codes >> np.uint64(32) & slots])


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(w, _SPARK_SEED) for w in words), np.uint64, len(words))


def _number_words(docs: DataFrame, shards: int) -> DataFrame:
    """The texts as chunks of one language each: the distinct words, and their numbers in the order of the text.

    Number 0 is a break. Chunks are dealt to the shards in turn.
    """
    chunk = _CHUNK_BYTES

    def numbered(lang: str, segments: list[bytes], turn: int) -> pa.RecordBatch:
        ids = defaultdict()
        ids.default_factory = ids.__len__
        words = _BREAK.join([b"", *segments]).replace(_BREAK, b" \xff ").split()
        numbers = np.fromiter(map(ids.__getitem__, words), np.int32, len(words))
        return pa.RecordBatch.from_pydict({"lang": [lang], "words": [b" ".join(ids)], "numbers": [numbers.tobytes()],
                                           "shard": [turn % shards]}, _CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, turn = defaultdict(list), 0, TaskContext.get().partitionId()
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for segment in _segments(text, chunk):
                    waiting[lang].append(segment)
                    size += len(segment)
                    if size > chunk:
                        for turn, (lang_now, segments) in enumerate(waiting.items(), turn + 1):
                            yield numbered(lang_now, segments, turn)
                        waiting, size = defaultdict(list), 0
        for turn, (lang_now, segments) in enumerate(waiting.items(), turn + 1):
            yield numbered(lang_now, segments, turn)

    return docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(run, _CHUNKS_DDL)


def _count_phrases(lang: str, own: list[bytes], word: np.ndarray, step: int, shards: int,
                   first_step: np.ndarray) -> pa.RecordBatch:
    """How often each phrase that this step has to count occurs in a chunk with the distinct words ``own``.

    A phrase is written behind its language and a tab. The one without words stands for the number of all words.
    """
    head = lang.encode() + b"\t"
    starts = [head + w for w in own]
    starts[0] = head
    found = []
    if step < shards:
        n = np.bincount(word, minlength=len(own))
        n[0] = n[1:].sum()
        found.append((starts, n, np.zeros(len(own), np.int64)))
    next_codes, codes = _codes(own), _codes(starts)[word]  # of a later word, and of the phrase at each place
    steps = np.append(_reached(codes, first_step), np.uint8(_NEVER))
    steps[:-1][word == 0] = _NEVER                         # no phrase goes across a break
    phrase = word.astype(np.int64)                         # a number for the phrase at each place
    for length in range(2, MAX_WORDS + 1):
        # A phrase is counted once the two shorter ones in it, here and at the next place, have reached the threshold.
        later = np.maximum(steps[:-1], steps[1:])
        at = np.flatnonzero(later < step)
        if length == MAX_WORDS:
            at = at[later[at] + shards >= step]
        if not len(at):
            break
        last = word[at + length - 1]
        _, first, inverse, n = np.unique(phrase[at] * len(own) + last, return_index=True, return_inverse=True,
                                         return_counts=True)
        since = later[at[first]].astype(np.int64) + 1
        due = np.flatnonzero(step < since + shards)
        texts = [b" ".join([starts[ids[0]], *[own[i] for i in ids[1:]]])
                 for ids in np.stack([word[at[first[due]] + i] for i in range(length)], 1).tolist()]
        found.append((texts, n[due], since[due]))
        codes[at] = _turned(codes[at]) ^ next_codes[last]
        # Shared slots may be older than the phrase. It has no place before its own parts have reached the threshold.
        reached = np.maximum(_reached(codes[at], first_step), later[at])
        steps = np.full(len(word) + 1, _NEVER, np.uint8)
        steps[at] = reached
        phrase[at] = inverse
    if not found:
        return pa.RecordBatch.from_pylist([], _COUNTS)
    texts = pa.array([t for part, _, _ in found for t in part], pa.binary()).view(pa.string())
    n, since = (np.concatenate([f[i] for f in found]) for i in (1, 2))
    return pa.RecordBatch.from_arrays([texts, pa.array(since, pa.int32()), pa.array(n, pa.int64())], schema=_COUNTS)


def _scan(chunks: DataFrame, step: int, shards: int, first_step: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(first_step.value, np.uint8)
        for batch in batches:
            for lang, words, numbers in zip(*batch.columns, strict=True):
                numbers = np.frombuffer(numbers.as_buffer(), np.int32)
                yield _count_phrases(lang.as_py(), words.as_py().split(b" "), numbers, step, shards, table)

    return chunks.select("lang", "words", "numbers").mapInArrow(run, _COUNTS_DDL)


def _language() -> Column:
    """The language before the last tab of ``phrase``."""
    return F.col("phrase").substr(F.lit(1), F.length("phrase") - F.length(F.substring_index("phrase", "\t", -1)) - 1)


def _slots_taken(phrases: DataFrame, n_slots: int) -> np.ndarray:
    """The slots of the given phrases. The driver gets one bit for each slot, never the phrases."""
    words = F.split(F.substring_index("phrase", "\t", -1), " ")
    first = F.concat(_language(), F.lit("\t"), words[0])
    code = F.aggregate(F.slice(words, 2, MAX_WORDS), F.xxhash64(first), lambda code, word: (
        F.shiftleft(code, _TURN).bitwiseOR(F.shiftrightunsigned(code, 64 - _TURN)).bitwiseXOR(F.xxhash64(word))))
    phrases = phrases.select(code.alias("code"))
    slots = F.array(*(h.bitwiseAND(F.lit(n_slots - 1)) + 1 for h in (F.col("code"), F.shiftrightunsigned("code", 32))))
    blocks = (phrases.select(F.explode(slots).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    taken = np.zeros(n_slots, bool)
    for block, bits in blocks.toLocalIterator():
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")[:n_slots]
        start = (block - 1) * 8 * len(bits)
        taken[start:start + len(own)] = own
    return taken


def count_frequent_phrases(docs: DataFrame, at_least: int = 30, shards: int = 2) -> DataFrame:
    """Exact counts of all phrases of up to four words that occur ``at_least`` times in texts of one language.

    The result has ``lang``, ``phrase``, ``words`` (their number) and ``n``. The row with no words has the number of
    all words of the language; a language with fewer words than ``at_least`` has no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    _number_words(docs, shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema(_CHUNKS_DDL).parquet(f"{folder}/texts")
    size = texts.agg(F.sum(F.octet_length("numbers"))).first()[0] or 0
    n_slots = min(_MOST_SLOTS, max(1 << 16, 1 << (size // 16).bit_length()))

    first_step = np.full(n_slots, _NEVER, np.uint8)
    finished, open_counts, step, last_change = [], None, 0, -1
    while step < shards or step <= last_change + shards:
        table = spark.sparkContext.broadcast(first_step.tobytes())
        counted = _scan(texts.where(F.col("shard") == step % shards), step, shards, table)
        if open_counts is not None:
            counted = counted.unionByName(open_counts)
        done = F.col("since") + shards - 1 <= step
        (counted.groupBy("phrase").agg(F.min("since").alias("since"), F.sum("n").alias("n"))
         .where(~done | (F.col("n") >= at_least)).withColumn("done", done)
         .write.partitionBy("done").parquet(f"{folder}/step={step}"))
        table.unpersist()
        counts = spark.read.schema(f"{_COUNTS_DDL}, done boolean").parquet(f"{folder}/step={step}")
        finished.append(counts.where("done").select("phrase", "n"))
        open_counts = counts.where("not done").drop("done")
        extensible = F.size(F.split(F.substring_index("phrase", "\t", -1), " ")) < MAX_WORDS
        new = _slots_taken(counts.where((F.col("n") >= at_least) & extensible), n_slots) & (first_step == _NEVER)
        if new.any():
            first_step[new] = step
            last_change = step
        step += 1

    counts = finished[0]
    for more in finished[1:]:
        counts = counts.unionByName(more)
    phrase = F.substring_index("phrase", "\t", -1)
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return counts.select(_language().alias("lang"), phrase.alias("phrase"), words.alias("words"), "n")


def _with_count(rows: DataFrame, part: str, counts: DataFrame, often: int, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part``.

    A word may begin a large share of all phrases. The counts of such parts are broadcast: at most a thousand of
    each length occur ``often``, a thousandth of the corpus. In the other join, what they found is spread by phrase.
    """
    hot = counts.where(F.col("n") >= often).select("lang", F.col("phrase").alias(part), F.col("n").alias("hot"))
    others = counts.where(F.col("n") < often).select("lang", F.col("phrase").alias("key"), F.col("n").alias("other"))
    key = F.when(F.col("hot").isNull(), F.col(part)).otherwise(F.concat(F.lit("\t"), "phrase"))  # no phrase has a tab
    return (rows.join(F.broadcast(hot), ["lang", part], "left").withColumn("key", key)
            .join(others, ["lang", "key"], "left").withColumn(name, F.coalesce("hot", "other")).drop("hot", "other", "key"))


def mine_collocations(docs: DataFrame, at_least: int = 30, most: int = 2000, covered_percent: int = 80,
                      shards: int = 2) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language, of documents with ``lang`` and ``text``.

    Texts are lower-cased (A-Z) and cut at sentence marks and line breaks; words stand between spaces and tabs. A
    phrase that occurs a times is scored at the cut into two parts, occurring l and r times, where
    2,000,000 * a / (l + r) is lowest. Phrases go if a longer one holds ``covered_percent`` of their occurrences.
    Equal scores are ranked by count, then by phrase in byte order.

    A null text has no words, and a null language counts as ``und``. Repeated rows count each time. Other columns
    are ignored. Without phrases that are frequent enough the result is empty.
    """
    counts = stage(count_frequent_phrases(docs, at_least, shards), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    often = -(-(totals.agg(F.sum("total")).first()[0] or 1) // 1000)
    parts, phrases = counts.where("words between 1 and 3"), counts.where("words > 1")

    cuts = (phrases.withColumn("w", F.split("phrase", " ")).withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "cut", F.array_join(F.slice("w", 1, F.col("cut")), " ").alias("first"),
                    F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("rest")))
    cuts = _with_count(_with_count(cuts, "first", parts, often, "l"), "rest", parts, often, "r")
    # Products go beyond 64 bits, so they are decimals.
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (l + r)")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
               .select("lang", "phrase", "a", "at.score", "at.l", "at.r"))

    # A phrase one word longer occurs at least as often as any still longer one around it, so it is enough to look at.
    inner = F.array(*[F.array_join(F.slice("w", start, F.size("w") - 1), " ") for start in (1, 2)])
    longer = (phrases.where("words > 2").withColumn("w", F.split("phrase", " "))
              .select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    covered = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {int(covered_percent)}")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    # The best of each part of a language first, so that no task has to sort all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for by in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        kept = kept.withColumn("rank", rank).where(F.col("rank") <= most)
    return (kept.join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mine_collocations(read_table(spark, tables_dir, "documents"))
