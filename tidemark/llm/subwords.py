"""Encode text with a SentencePiece BPE vocabulary under seeded merge dropout, and decode it.

Encoding merges adjacent symbols, best-ranked merge first, from an agenda. With dropout, a merge taken from the agenda
is skipped if a hash of the document's key, the places of both symbols and the merged piece says so. So a word splits
differently from place to place and from document to document, yet a document always gets the same pieces. Any
segmentation decodes to exactly the original text.

A text is cut into units that no piece crosses, such as words. Units of similar length are merged together, one step of
every agenda at a time, as rows of numpy arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SPACE = "▁"
_WIDTHS = (2, 4, 6, 8, 11, 16, 24, 40, 64)  # of the rows; longer units are merged one by one
_CELLS = 500_000                           # characters encoded together
_NO_MERGE = np.int32(1 << 30)
_CODE_POINTS = 0x110000
_MARK, _LETTER, _JOINED, _SPACE, _BREAK = range(5)
_ALL_BITS = (1 << 64) - 1
_BY_LEFT, _BY_RIGHT, _BY_PIECE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9


def _mixed(x):
    """A 64-bit number, or an array of them, with all bits mixed."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _ALL_BITS
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _ALL_BITS
    return x ^ x >> 31


class _Pairs:
    """The piece that two adjacent symbols merge into, for arrays of symbols."""

    def __init__(self, pieces: dict[tuple[int, int], int]):
        self.keys = np.array([self._key(*pair) for pair in pieces] + [-1], np.int64)
        self.merged = np.array([*pieces.values(), -1], np.int32)
        self.tables, left, bits = [], np.arange(len(pieces)), 21
        for factor in count(_BY_LEFT, 2):
            slots = self._slots(self.keys[left], factor, bits)
            _, first = np.unique(slots, return_index=True)
            if self.tables and len(first) < len(left):
                continue  # the few pairs without a slot of their own in the first table get one in the second
            table = np.full(1 << bits, len(pieces), np.int32)
            table[slots[first]] = left[first]
            self.tables.append((factor, bits, table))
            left = np.delete(left, first)
            if not len(left):
                break
            bits = max(8, (len(left) ** 2).bit_length())

    @staticmethod
    def _key(left, right):
        return left << 21 | right

    @staticmethod
    def _slots(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(factor & _ALL_BITS) >> np.uint64(64 - bits)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged pieces, -1 where there is none."""
        keys, found = self._key(left, right), None
        for factor, bits, table in self.tables:
            at = table[self._slots(keys, factor, bits)]
            merged = np.where(self.keys[at] == keys, self.merged[at], -1)
            found = merged if found is None else np.maximum(found, merged)
        return found


class Vocabulary:
    """Pieces and merge ranks of a SentencePiece BPE model, with spaces as spaces.

    A symbol is the number of its piece, or for a character without one, its code point behind all pieces.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.piece_ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        byte_ids: dict[int, int] = {}
        scores: dict[str, float] = {}
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes_of.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                self.piece_ids[piece] = i
                scores[piece] = -processor.get_score(i)
                self.bytes_of.append(piece.encode())
        if any(" " in p.lstrip(" ") or "\n" in p[1:] for p in scores) or len(byte_ids) < 256:
            raise ValueError("the vocabulary needs byte pieces and pieces that start at spaces")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.ranks = np.full(self.size + 1, _NO_MERGE, np.int32)  # the last one is for -1
        for piece, score in scores.items():
            self.ranks[self.piece_ids[piece]] = order[score]

        self.symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        for piece, i in self.piece_ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        splits = ((piece[:k], piece[k:], i) for piece, i in self.piece_ids.items() for k in range(1, len(piece)))
        self.pairs = _Pairs({(left, right): i for a, b, i in splits
                             if (left := self.symbol(a)) is not None and (right := self.symbol(b)) is not None})
        self.kinds = self._kinds(scores)

    def symbol(self, text: str) -> int | None:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.piece_ids.get(text)

    @staticmethod
    def _kinds(pieces: Iterable[str]) -> np.ndarray:
        kinds = np.fromiter((_LETTER if chr(c).isalnum() else _MARK for c in range(_CODE_POINTS)), np.int8, _CODE_POINTS)
        kinds[ord(" ")], kinds[ord("\n")], kinds[ord("_")] = _SPACE, _BREAK, _JOINED
        for piece in pieces:
            for letter in re.findall(r"\w(?=[^\w ])", piece):
                kinds[ord(letter)] = _JOINED
        return kinds

    def unit_starts(self, chars: np.ndarray) -> np.ndarray:
        """Where a unit starts: at spaces and line breaks, and at a mark behind a letter or digit.

        Few letters stand before a mark in some piece; behind these, a mark starts no unit.
        """
        kinds = self.kinds[chars]
        now, before = kinds[1:], kinds[:-1]
        return np.append(True, (now == _BREAK) | (before == _BREAK) | (now == _SPACE) & (before != _SPACE)
                         | (now == _MARK) & (before == _LETTER))

    def merge_rows(self, symbols: np.ndarray, places: np.ndarray, limit: int) -> np.ndarray:
        """Merge the symbols of each row; returns them at their first places, with -1 at the others.

        ``places`` has the hash of the place of each row's first symbol. A merge whose hash is below ``limit`` is
        skipped. Rows may end in -1.
        """
        n, width = symbols.shape
        nowhere = n * width  # stands before the first and behind the last symbol of every row
        flat = np.append(symbols.astype(np.int64).ravel(), -1)
        cells = np.arange(nowhere + 1)
        after, before = cells + 1, cells - 1
        after[width - 1::width] = after[-1] = before[::width] = nowhere
        merged = self.pairs.find(flat, flat[after])
        ranks = self.ranks[merged]
        by_row = ranks[:-1].reshape(n, width)
        rows = np.arange(n)
        while len(rows):
            best = by_row[rows].argmin(1)
            at = rows * width + best
            found = ranks[at] != _NO_MERGE
            rows, at = rows[found], at[found]
            if limit:
                right = (after[at] - rows * width).astype(np.uint64) * np.uint64(_BY_RIGHT)
                draws = places[rows] + best[found].astype(np.uint64) * np.uint64(_BY_LEFT) + right
                skipped = _mixed(draws + merged[at].astype(np.uint64) * np.uint64(_BY_PIECE)) < limit
                ranks[at[skipped]] = _NO_MERGE
                at = at[~skipped]
            gone = after[at]
            flat[at] = merged[at]
            flat[gone], ranks[gone] = -1, _NO_MERGE
            after[at] = behind = after[gone]
            before[behind] = at
            for left, right in ((at, behind), (before[at], at)):
                merged[left] = new = self.pairs.find(flat[left], flat[right])
                ranks[left] = self.ranks[new]
            flat[nowhere], ranks[nowhere] = -1, _NO_MERGE
        return flat[:-1].reshape(n, width)

    def merge_long(self, symbols: np.ndarray, place: int, limit: int) -> np.ndarray:
        """As ``merge_rows``, for one long unit, with its agenda as a heap."""
        n, out = len(symbols), symbols.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs.find(symbols[:-1].astype(np.int64), symbols[1:].astype(np.int64))
        agenda = [(rank, i, i + 1, piece) for i, (rank, piece) in enumerate(zip(self.ranks[first].tolist(), first.tolist()))
                  if piece >= 0]
        parts = {(i, j): piece for _, i, j, piece in agenda}  # what may still merge at each two places
        heapify(agenda)

        def consider(i: int, j: int) -> None:
            piece = int(self.pairs.find(np.array([out[i]]), np.array([out[j]]))[0])
            parts[i, j] = piece
            if piece >= 0:
                heappush(agenda, (int(self.ranks[piece]), i, j, piece))

        while agenda:
            _, i, j, piece = heappop(agenda)
            if out[i] < 0 or after[i] != j or parts[i, j] != piece:
                continue  # one of the two symbols has gone into another merge
            if limit and _mixed(place + i * _BY_LEFT + j * _BY_RIGHT + piece * _BY_PIECE & _ALL_BITS) < limit:
                parts[i, j] = -1
                continue
            out[i], out[j] = piece, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                consider(i, k)
            if before[i] >= 0:
                consider(before[i], i)
        return np.array(out)

    def encode(self, texts: list[str], keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts one behind the other, and how many each text has."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        is_start = self.unit_starts(chars)
        is_start[begins] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(chars))
        text = np.searchsorted(ends, starts, "right")
        places = keys[text] + (starts - begins[text]).astype(np.uint64) * np.uint64(_BY_LEFT)

        symbols = self.symbols[chars]
        narrower = 1
        for width in _WIDTHS:
            units = np.flatnonzero((lengths > narrower) & (lengths <= width))
            narrower = width
            for some in np.array_split(units, -(-len(units) * width // _CELLS) or 1):
                cells = starts[some][:, None] + np.arange(width)
                inside = np.arange(width) < lengths[some][:, None]
                rows = np.where(inside, symbols[np.minimum(cells, len(chars) - 1)], -1)
                symbols[cells[inside]] = self.merge_rows(rows, places[some], limit)[inside]
        for unit in np.flatnonzero(lengths > narrower):
            own = slice(starts[unit], starts[unit] + lengths[unit])
            symbols[own] = self.merge_long(symbols[own], int(places[unit]), limit)

        kept = np.flatnonzero(symbols >= 0)
        ids = symbols[kept]
        single = ids >= self.size  # characters without a piece become the pieces of their bytes
        unknown = chars[kept[single]]
        n_ids = np.ones(len(ids), np.int64)
        n_ids[single] = 1 + (unknown > 0x7F) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        by_bytes = np.repeat(single, n_ids)
        total = np.append(0, np.cumsum(n_ids))
        ids = np.repeat(ids, n_ids)
        ids[by_bytes] = self.byte_ids[np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return ids, np.diff(total[np.searchsorted(kept, ends)], prepend=0)


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary stays in the Python worker for its next task."""
    return Vocabulary(model)


def _some_texts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in lists of about ``_CELLS`` characters, with the place of the first. Texts get a space in front."""
    first, some, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py()
        some.append(" " + text if text else "")
        size += len(some[-1])
        if size >= _CELLS:
            yield first, some
            first, some, size = i + 1, [], 0
    if some:
        yield first, some


def encode(text: str | Column, key: str | Column, model: bytes, rate: float = 0.1, seed: int = 0) -> Column:
    """Piece ids of ``text``. ``key`` (a long) and ``seed`` determine which merges are skipped.

    A null text gives null and an empty one an empty list. With ``rate`` 0 the ids are those of the
    model's own encoder. A null key counts as 0. Equal texts with equal keys get equal ids.
    """
    limit = min(int(rate * (1 << 64)), _ALL_BITS)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model)
        for texts, keys in batches:
            keys = keys.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            keys = _mixed(keys ^ np.uint64(_mixed(seed & _ALL_BITS)))
            ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for first, some in _some_texts(texts):
                if any(some):
                    own, n = vocabulary.encode(some, keys[first:first + len(some)], limit)
                else:
                    own, n = ids[0], np.zeros(len(some), np.int64)
                ids.append(own)
                sizes.append(n)
            ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=texts.is_null())

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")(text, key)


def decode(pieces: str | Column, model: bytes) -> Column:
    """The text of an array of piece ids; null gives null and an empty array an empty text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = _vocabulary(model).bytes_of
        for batch in batches:
            pieces = (value.values.to_numpy().tolist() if value.is_valid else None for value in batch)
            yield pa.array([None if ids is None else b"".join(map(bytes_of.__getitem__, ids))[1:].decode()
                            for ids in pieces], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(pieces)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The model file, read once on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes | None = None, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, pieces, n_pieces) for documents with ``doc_id`` and ``text``."""
    ids = encode("text", F.xxhash64("doc_id"), model or read_model(), rate, seed)
    return docs.select("doc_id", ids.alias("pieces")).withColumn("n_pieces", F.size("pieces"))


def encode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document under merge dropout, and the SHA-256 of the text that they decode to."""
    model = read_model()
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), model)
    return encoded.withColumn("decoded_sha256", F.sha2(decode("pieces", model).cast("binary"), 256))
