"""Find benchmark items inside documents, with DataFrame functions only.

Every document is probed with short windows at a fixed stride, every benchmark item at each position.
A window is reduced to a SimHash: each of its 64 bits is the majority of that bit over the hashes of its
seven pairs of neighbouring words. Fingerprints that differ in three bits or fewer agree on at least one of four blocks of 16 bits, so
a join on the blocks finds all of them. Each hit lines an item up with a stretch of the document as long as
the item, whose weighted shingles are then compared with those of the item exactly.

Items shorter than a window have so few shingles that one changed word takes them below the limit. They are
found by a hash of all their words, at each position of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stage
from tidemark.sources.tables import read_table

WINDOW_WORDS = 8
STRIDE = 8
RADIUS = 3
SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75
_BROADCAST_WINDOWS = 500_000   # of benchmark items; more are joined by a shuffle
_BROADCAST_ROWS = 1_000_000


def _words(text: str | Column) -> Column:
    """Runs of letters and digits in lower case, so that markup and line breaks don't hide a copy."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _majority(a: Column, b: Column, c: Column) -> Column:
    return a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseXOR(b)))


def _odd(a: Column, b: Column, c: Column) -> Column:
    return a.bitwiseXOR(b).bitwiseXOR(c)


def fingerprints(table: DataFrame, words: str, stride: int) -> DataFrame:
    """``table`` without ``words``, a row for each window: ``at``, its first word, and ``print``.

    The seven hashes are added bit by bit in columns of ones, twos and fours; a bit is set in four
    or more of them exactly when its column of fours is.
    """
    own = F.col(words)
    pairs = F.zip_with(own, F.slice(own, F.lit(2), F.size(own)), lambda a, b: F.xxhash64(a, b))
    # Always true; as a random expression it stays a step of its own and isn't repeated for each window.
    hashed = table.where(F.size(words) >= WINDOW_WORDS).withColumn(words, F.when(F.rand() >= 0, pairs))
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS, F.lit(stride))
    window = F.transform(starts, lambda i: F.struct(
        i.alias("at"), *(F.get(F.col(words), i + k).alias(f"h{k}") for k in range(7))))
    rest = [c for c in table.columns if c != words]
    h = [F.col(f"h{k}") for k in range(7)]
    return (hashed.select(*rest, F.inline(window))
            .select(*rest, "at", h[6].alias("last"), _odd(*h[:3]).alias("one_a"), _odd(*h[3:6]).alias("one_b"),
                    _majority(*h[:3]).alias("two_a"), _majority(*h[3:6]).alias("two_b"))
            .select(*rest, "at", "two_a", "two_b", _majority(*map(F.col, ("one_a", "one_b", "last"))).alias("two_c"))
            .select(*rest, "at", _majority(*map(F.col, ("two_a", "two_b", "two_c"))).alias("print")))


def _blocks(table: DataFrame) -> DataFrame:
    """A row for each 16-bit block of ``print``; ``block`` also holds which of the four it is."""
    block = [F.shiftrightunsigned("print", 16 * k).bitwiseAND(0xFFFF) + (k << 16) for k in range(4)]
    return table.withColumn("block", F.explode(F.array(*block)))


def _runs(table: DataFrame, words: str, lengths: list[int]) -> DataFrame:
    """``table`` without ``words``, a row for each run of so many words: ``at``, its first word, ``length`` and its hash ``run``."""
    own = F.col(words)

    def of_length(n: int) -> Column:
        starts = F.when(F.size(own) >= n, F.sequence(F.lit(0), F.size(own) - n))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.struct(
            i.alias("at"), F.lit(n).alias("length"), F.xxhash64(*(F.get(own, i + k) for k in range(n))).alias("run")))
    rest = [c for c in table.columns if c != words]
    return table.select(*rest, F.inline(F.concat(*map(of_length, lengths))))


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
    return F.transform(starts, lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(SHINGLE_WORDS))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Sum of the smaller over the sum of the larger counts of every element of two arrays."""
    def total(pick) -> Column:
        def add(acc: Column, x: Column) -> Column:
            return acc + pick(*(F.size(F.filter(side, lambda y: y == x)) for side in (a, b)))
        return F.aggregate(F.array_union(a, b), F.lit(0), add)
    return total(F.least) / total(F.greatest)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, row) for every item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text. Letters and digits count, in lower case.
    The best place is given, the first one among equals; ``row`` is a hash of id and text that names the document
    where ids are null or repeated. Null and empty texts match nothing. Items of fewer than eight words are found
    where they stand unchanged, so leave out items that any text may hold. Items shorter than 16 words make the
    stride shorter. Repeated rows count once. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    items = stage(items.select("item_id", _words("text").alias("item")).where(F.size("item") > 0), "benchmark-leaks")
    size, keyed = F.size("item"), items.withColumn("item_key", F.xxhash64("item"))
    windows, shortest, short = items.agg(
        F.sum(size), F.min(F.when(size >= WINDOW_WORDS, size)), F.collect_set(F.when(size < WINDOW_WORDS, size))).first()
    few = F.broadcast if (windows or 0) <= _BROADCAST_WINDOWS else lambda table: table
    # Short enough that a copy with a changed word at its edge still holds a whole window.
    stride = max(1, min(STRIDE, (shortest or 2 * STRIDE) - WINDOW_WORDS))
    worded = docs.select("row", _words("text").alias("words"))
    probes = _blocks(fingerprints(worded, "words", stride))
    prints = _blocks(fingerprints(keyed.withColumnRenamed("item", "words"), "words", 1)).select(
        "item_id", "item_key", "block", F.col("at").alias("item_at"), F.col("print").alias("item_print"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    hits = probes.join(few(prints), (probes["block"] == prints["block"]) & near).select(
        "row", "item_id", "item_key", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word"))
    if short:
        whole = (_runs(keyed.where(size < WINDOW_WORDS).withColumn("size", size), "item", sorted(short))
                 .where("length = size").drop("at", "size"))
        hits = hits.union(_runs(worded, "words", sorted(short)).withColumnRenamed("at", "first_word")
                          .join(few(whole), ["run", "length"]).select("row", "item_id", "item_key", "first_word"))

    found = stage(hits.distinct(), "benchmark-leaks")
    if found.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS:
        found = F.broadcast(found)
    stretch = F.slice(_words("text"), F.col("first_word") + 1, F.size("item"))
    placed = docs.join(found, "row").join(keyed.distinct(), ["item_id", "item_key"]).select("doc_id", "row", "item_id", "first_word", "item", stretch.alias("words"))
    # Written, so that the optimiser doesn't move the splitting of a text into the comparison of shingles.
    pairs = stage(placed.select("doc_id", "row", "item_id", "first_word", _shingles(F.col("words")).alias("a"),
                                _shingles(F.col("item")).alias("b")), "benchmark-leaks")
    score = F.struct(weighted_similarity(F.col("a"), F.col("b")).alias("similarity"), (-F.col("first_word")).alias("place"))
    return (pairs.groupBy("doc_id", "row", "item_id").agg(F.max(score).alias("best"))
            .where(F.col("best.similarity") >= LEAST_SIMILARITY)
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"), "row"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are."""
    leaks = stage(find_leaks(docs, items).select("row").distinct(), "benchmark-leaks")
    if leaks.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["row"], "left_anti")


def find_in_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("row")
