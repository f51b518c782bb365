"""Pack tokenized examples into training sequences of a fixed length.

A sequence has room for a number of tokens, of segments (pieces of examples)
and of loss-bearing tokens. What an example needs of the three is a vector; the
next piece for a sequence is the one whose vector has the largest dot product
with the room that is left, each limit counting as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.llm.storage import text_slices
from airgrain.llm.token_ids import byte_encoder

POOL = 512  # pieces to choose from

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint"
)


class Piece(NamedTuple):
    """Ids ``start`` to ``stop`` of an example whose loss begins at ``loss_from``."""

    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int
    stop: int

    def loss(self) -> int:
        return max(0, self.stop - max(self.start, self.loss_from))

    def cut(self, tokens: int, loss: int) -> tuple[Piece | None, Piece | None]:
        """The longest beginning within both limits, and the rest."""
        at = int(min(self.start + tokens, max(self.start, self.loss_from) + loss, self.stop))
        parts = self._replace(stop=at), self._replace(start=at)
        return tuple(p if p.start < p.stop else None for p in parts)


class Packer:
    """Places pieces into sequences; ``limits``: tokens, segments and loss-bearing tokens of one."""

    def __init__(self, limits: tuple[int, int, int]) -> None:
        self.limits = np.array(limits)
        self.pool: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take in an example; yields the sequences that it fills alone, then those of a full pool."""
        tokens, _, loss = self.limits
        while piece is not None and piece.stop - piece.start >= tokens:
            first, rest = piece.cut(tokens, loss)
            if first.stop - first.start < tokens:
                break
            yield [first]
            piece = rest
        if piece is not None:
            self.pool.append(piece)
        if len(self.pool) >= POOL:
            yield from self.drain(POOL // 4)

    def drain(self, left: int = 0) -> Iterator[list[Piece]]:
        """Fill sequences until at most ``left`` pieces remain in the pool."""
        need = np.array([[p.stop - p.start, 1, p.loss()] for p in self.pool]).reshape(-1, 3)
        free = np.ones(len(need), bool)
        while free.sum() > left:
            room, sequence = self.limits.copy(), []
            while room[0] and room[1] and free.any():
                worth = (need / self.limits) @ (room / self.limits)
                fits = free & (need <= room).all(1)
                best = int(np.argmax(np.where(fits if fits.any() else free, worth, -1)))
                piece, rest = self.pool[best].cut(room[0], room[2])
                if piece is None:  # only loss-bearing tokens remain, and there is no room for them
                    break
                sequence.append(piece)
                room -= [piece.stop - piece.start, 1, piece.loss()]
                if rest is None:
                    free[best] = False
                else:
                    self.pool[best], need[best] = rest, [rest.stop - rest.start, 1, rest.loss()]
            yield from [sequence] if not room[0] else powers_of_two(sequence)
        self.pool = [p for p, f in zip(self.pool, free, strict=True) if f]


def powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence that isn't full into some whose lengths are powers of two, which need no padding."""
    left = sum(p.stop - p.start for p in sequence)
    pieces = iter(sequence)
    piece = next(pieces, None)
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            first, rest = piece.cut(room, room)
            part.append(first)
            room -= first.stop - first.start
            piece = rest if rest is not None else next(pieces, None)
        yield part


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    max_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    prompt_tokens: str | None = None,
) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) and pack them into sequences of at most ``max_tokens`` tokens.

    ``tokenizer`` is a byte-level tokenizer's file that every executor can open.
    ``end_id`` follows each document, so an empty or null text has that token
    alone. Documents are cut where a sequence is full; each token lies in one
    piece. A sequence has ``max_tokens`` tokens or a power of two. Column
    ``prompt_tokens``, if named, tells how many tokens at an example's start
    bear no loss (null: none); other columns are ignored. By default all
    tokens of a sequence may bear loss.

    Returns one row for each piece: ``doc_id, start`` (ids of the document
    before it), ``length, ids`` (binary, unsigned 32-bit little-endian),
    ``doc_tokens, sequence_id, offset`` (in the sequence) and ``loss_tokens``.
    Rows that repeat a doc_id are separate examples. Each task packs what it
    reads without a shuffle; an empty table gives no rows.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = byte_encoder(tokenizer), Packer(limits)
        number = TaskContext.get().partitionId() << 32

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    data = p.ids[p.start : p.stop].astype("<u4").tobytes()
                    out.append((p.doc_id, p.start, p.stop - p.start, data, len(p.ids), number, offset, p.loss()))
                    offset += p.stop - p.start
                number += 1
            columns = zip(*out, strict=True) if out else [[]] * len(schema)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in text_slices(batches, max_bytes=1_000_000):
            done: list[list[Piece]] = []
            texts = encoder.encode(batch.column("text").to_pylist())
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "prompt"))
            for doc_id, prompt, ids in zip(*columns, texts, strict=True):
                ids = np.append(ids, np.uint32(end_id))
                done.extend(packer.add(Piece(doc_id, ids, max(prompt or 0, 0), 0, len(ids))))
            yield rows(done)
        yield rows(list(packer.drain()))

    fields = [f.split() for f in PIECE_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in fields])
    prompt = F.col(prompt_tokens).cast("bigint") if prompt_tokens else F.lit(0).cast("bigint")
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), prompt.alias("prompt")
    ).mapInArrow(run, PIECE_SCHEMA)
