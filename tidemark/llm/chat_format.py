"""Render conversations for chat training, encode them once, and mark the tokens to learn from.

A turn is rendered as ``<turn>role<text>text</turn>``. The three marks are tokens of their own. Where a role
or a text holds a mark, a backslash is put behind its ``<``, which also works on marks that have backslashes
already, so reading back gives exactly what was said. A conversation is encoded whole, with the offset of
every token; binary search in these offsets turns the places of the learnt texts into ranges of tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = MARKS = "<turn>", "<text>", "</turn>"
# White space is bounded, since the pattern engine fails on the look-ahead after very long runs.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,1000}(?!\S)|\s{1,1000}"""

_MARK = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_HIDDEN_MARK = re.compile(r"<\\(\\*)(turn>|text>|/turn>)")
_RENDERED_TURN = re.compile(f"{TURN}(.*?){TEXT}(.*?){END}", re.DOTALL)
_PART_TURNS = 1000
_PART_CHARS = 4_000_000

_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int32()), ("text", pa.string()),
                        ("tokens", pa.list_(pa.int32())), ("learnt", pa.list_(pa.list_(pa.int32())))])
_FORMATTED_DDL = "conv_id long, part long, piece int, text string, tokens array<int>, learnt array<array<int>>"
_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
_DIGEST_DDL = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def hide_marks(text: str) -> str:
    return _MARK.sub(r"<\\\1\2", text) if "<" in text else text


def show_marks(text: str) -> str:
    """The inverse of ``hide_marks``."""
    return _HIDDEN_MARK.sub(r"<\1\2", text) if "<\\" in text else text


class ChatVocabulary:
    """A byte-level BPE vocabulary, from the lines of a rank file, with the three marks added."""

    def __init__(self, ranks: bytes):
        pieces = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        first = max(pieces.values()) + 1
        marks = {mark: first + i for i, mark in enumerate(MARKS)}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORD_PATTERN, mergeable_ranks=pieces, special_tokens=marks)
        self.n_bytes = np.zeros(first + len(marks), np.int64)
        for piece, rank in [*pieces.items(), *((m.encode(), i) for m, i in marks.items())]:
            self.n_bytes[rank] = len(piece)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a rendered conversation, and the byte at which each token starts."""
        tokens = np.array(self.encoding.encode(text, allowed_special="all"), np.int32)
        ends = np.cumsum(self.n_bytes[tokens])
        return tokens, ends - self.n_bytes[tokens]


@lru_cache(maxsize=1)
def _vocabulary(ranks: bytes) -> ChatVocabulary:
    return ChatVocabulary(ranks)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """The rank file, read once on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def render(turns: list[tuple[str | None, str | None]], learn_from: str) -> tuple[str, np.ndarray]:
    """The rendered (role, text) pairs, and start and end byte of each text of the role ``learn_from``."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{hide_marks(role or '')}{TEXT}", hide_marks(text or "")
        start = at + len(head.encode())
        end = start + len(body.encode())
        if role == learn_from:
            spans.append((start, end))
        parts += head, body, END
        at = end + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def format_conversations(turns: DataFrame, learn_from: str = "assistant", ranks: bytes | None = None) -> DataFrame:
    """Rendered and encoded conversations of rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``learnt`` lists the [first, end) token ranges that hold the texts of the role ``learn_from``, and nothing
    else. Turns come in order, equal ones by role and text, a null turn first; repeated rows are turns of their
    own. A null role or text counts as empty, and a null ``conv_id`` as a conversation. Other columns are ignored.

    A conversation is one row, unless it has turn numbers of 1,000 and more or over four million characters.
    Such a one is cut between turns into rows in the order of ``part`` and ``piece``, which different tasks encode.
    """
    ranks = ranks or read_ranks()

    def encoded(key: tuple[int, int], piece: int, turns: list[tuple[str | None, str | None]]) -> dict:
        text, spans = render(turns, learn_from)
        tokens, starts = _vocabulary(ranks).encode(text)
        return {"conv_id": key[0], "part": key[1], "piece": piece, "text": text, "tokens": tokens,
                "learnt": np.searchsorted(starts, spans).tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, piece, said, size, done, done_size = None, 0, [], 0, [], 0
        for batch in batches:
            for conv_id, part, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if said and (key != (conv_id, part) or size > _PART_CHARS):
                    done.append(encoded(key, piece, said))
                    done_size += size
                    piece = piece + 1 if key == (conv_id, part) else 0
                    said, size = [], 0
                    if done_size > _PART_CHARS:
                        yield pa.RecordBatch.from_pylist(done, _FORMATTED)
                        done, done_size = [], 0
                key = conv_id, part
                said.append((role, text))
                size += len(text or "") + len(role or "")
        if said:
            done.append(encoded(key, piece, said))
        yield pa.RecordBatch.from_pylist(done, _FORMATTED)

    part = F.floor(F.coalesce("turn", F.lit(0)) / _PART_TURNS).alias("part")
    dealt = (turns.select("conv_id", part, "turn", "role", "text").repartition("conv_id", "part")
             .sortWithinPartitions("conv_id", "part", "turn", "role", "text"))
    return dealt.select("conv_id", "part", "role", "text").mapInArrow(run, _FORMATTED_DDL)


def _read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """One digest for each run of rows of the same conversation within a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _vocabulary(ranks).encoding.decode
        now, turns, loss = None, None, None
        for batch in batches:
            out = []
            for conv_id, tokens, learnt in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now["conv_id"] != conv_id:
                    if now is not None:
                        out.append(now | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()})
                    now = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = decode(tokens)
                now["formatted_chars"] += len(text)
                for role, said in _RENDERED_TURN.findall(text):
                    now["n_turns"] += 1
                    turns.update(f"{show_marks(role)}\n{show_marks(said)}\n".encode())
                for first, end in learnt:
                    said = show_marks(decode(tokens[first:end]))
                    now["loss_chars"] += len(said)
                    loss.update(said.encode())
            yield pa.RecordBatch.from_pylist(out, _DIGEST)
        if now is not None:
            last = now | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            yield pa.RecordBatch.from_pylist([last], _DIGEST)

    return formatted.select("conv_id", "tokens", "learnt").mapInArrow(run, _DIGEST_DDL)


def conversation_digests(turns: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """What the tokens of each conversation read back as: number of turns, lengths and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break, and ``loss_sha256`` the
    texts under the loss mask. Conversations in several parts are put in order by one task, which reads them
    as a stream; all others are read where they were encoded.
    """
    ranks = ranks or read_ranks()
    part = F.floor(F.coalesce("turn", F.lit(0)) / _PART_TURNS)
    long = (turns.groupBy("conv_id").agg(F.min(part).alias("first"), F.max(part).alias("last"))
            .where("first < last").select(F.col("conv_id").alias("long_id")))
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    whole = format_conversations(turns.join(long, same, "left_anti"), ranks=ranks)
    in_parts = (format_conversations(turns.join(long, same, "left_semi"), ranks=ranks)
                .repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece"))
    return _read_back(whole, ranks).unionByName(_read_back(in_parts, ranks))
