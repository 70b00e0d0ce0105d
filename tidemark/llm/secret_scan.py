"""Find credentials in text: fixed patterns plus a compression-novelty test.

Three patterns always count: assignments such as ``token = "..."``, access key ids and long
hexadecimal runs. Other strings are judged by how new they are. A string that follows a
sensitive word is compressed together with the text around it, by zstandard primed with a
dictionary of common identifiers; the bytes that it adds are its novelty. Names and prose
reuse letters and parts that the compressor already knows and add little, while keys and
passwords add nearly their full length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

KINDS = ("assign", "access", "hex", "novel")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

# Patterns over UTF-8 bytes; the first is applied to the text with A-Z in lower case.
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_MIN_VALUE = 12

# Words after which an unusual string is likely a credential.
_SENSITIVE_WORDS = (b"passphrase", b"password", b"passwd", b"secret", b"token", b"api_key", b"api-key", b"apikey",
                    b"access_key", b"access-key", b"private_key", b"private-key", b"credential", b"authorization",
                    b"bearer")
_SENSITIVE = re.compile(b"|".join(_SENSITIVE_WORDS))
_RUN = re.compile(rb"[A-Za-z0-9+/_=.~-]{12,}")
_DIGIT = re.compile(rb"[0-9]")
_REACH = 64          # bytes after a sensitive word in which a candidate may start
_SURROUNDING = 512   # bytes on each side that prime the compressor

# Identifiers common in source code and settings files.
IDENTIFIERS = """
access_key access_token api_key application authorization aws_access_key_id aws_secret_access_key base64 bearer
bucket certificate class client_id client_secret config configuration connection_string container content_type
credential database default_value description development document encoding endpoint environment exception false
function getElementById hostname identifier import index instance integer interface localhost message metadata method
namespace null object organization parameter password permission private_key production properties protocol
public_key received refresh_token region repository request response return runtime secret_key self server service
session_id settings signature source staging static string subscription template tenant_id timestamp transaction true
undefined update username uuid validate value variable version 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()


def _novelty(compressor: zstandard.ZstdCompressor, before: bytes, value: bytes, after: bytes) -> float:
    """Compressed bytes that ``value`` adds to its surroundings, per byte of its own."""
    around = len(compressor.compress(before + after))
    return (len(compressor.compress(before + after + value)) - around) / len(value)


def _find(text: bytes, compressor: zstandard.ZstdCompressor, threshold: float,
          letters_threshold: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in byte offsets."""
    lower = text.lower()
    found = []
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(lower) if len(m[1]) >= _MIN_VALUE]
    if b"AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(word in lower for word in _SENSITIVE_WORDS):
        # Each run of key characters is measured once, from the first sensitive word before or in it.
        spans = sorted((s, e) for _, s, e in found)
        starts, furthest = [s for s, _ in spans], [0, *accumulate((e for _, e in spans), max)]
        runs = _RUN.finditer(text)
        run = next(runs, None)
        for word in _SENSITIVE.finditer(lower):
            while run and run.end() < word.end() + _MIN_VALUE:
                run = next(runs, None)
            while run and run.start() <= word.end() + _REACH:
                start, end = max(run.start(), word.end()), run.end()
                if furthest[bisect_left(starts, end)] <= start:  # no base span overlaps it
                    before, after = text[max(0, start - _SURROUNDING):start], text[end:end + _SURROUNDING]
                    least = threshold if _DIGIT.search(text, start, end) else letters_threshold
                    if _novelty(compressor, before, text[start:end], after) >= least:
                        found.append(("novel", start, end))
                run = next(runs, None)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The spans with byte offsets turned into code point offsets, in one pass over the text."""
    at, points = 0, {}
    seen = 0
    for offset in sorted({o for _, *pair in spans for o in pair}):
        seen += len(text[at:offset].decode())
        at, points[offset] = offset, seen
    return [{"kind": kind, "start": points[s], "end": points[e]} for kind, s, e in spans]


def secret_spans(text: str | Column, identifiers: Sequence[str] = IDENTIFIERS, threshold: float = 0.72,
                 letters_threshold: float = 0.85) -> Column:
    """Secrets of a text column as ``array<struct<kind,start,end>>`` in code points, end exclusive.

    Spans are ordered by start, then by kind in the order of ``KINDS``. A null or empty text has
    none. ``threshold`` is the least novelty, in compressed bytes per byte, of a ``novel`` span.
    Without a digit it is ``letters_threshold``, as long names and rare words add more than other known text.
    """
    primer = " ".join(identifiers).encode()

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=6, dict_data=known, write_content_size=False)
        for batch in batches:
            out = []
            for value in batch:
                raw = (value.as_py() or "").encode()
                spans = _find(raw, compressor, threshold, letters_threshold)
                out.append(_code_points(raw, spans) if spans else [])
            yield pa.array(out, _ARROW_SPANS)

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, SPAN_TYPE)(text)


def redact(text: str | Column, spans: str | Column, mark: str = "[secret]") -> Column:
    """``text`` with every run of overlapping ``spans`` replaced by ``mark``; null stays null."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.concat(acc["out"], F.substring(text, acc["at"] + 1, span["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.when(span["start"] >= acc["at"], gap).otherwise(acc["out"]).alias("out"),
                        F.greatest(acc["at"], span["end"]).alias("at"))

    def finish(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, their digest, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans("text").alias("secrets"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *counts[:3], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), counts[3])
