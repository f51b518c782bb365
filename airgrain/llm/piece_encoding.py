"""SentencePiece encoding that tells which bytes of the text each piece covers.

The library encodes normalised text. Normalising follows the character map that
is compiled into the model: at each place the longest key of its trie that the
text continues with is replaced, and every byte written is aligned with the
place it came from. A piece's bytes in the normalised text then give its span
in the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.llm.storage import text_slices

SPACE = "▁".encode()  # stands for a space in normalised text


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 keys, then the replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest key at ``start``."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for at in range(start, len(data)):
            node ^= data[at]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[at]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, at + 1 - start
        return found and (self.texts[found[0] : self.texts.index(b"\0", found[0])], found[1])


class Normalizer:
    """Normalises text by a model's ``normalizer_spec``, with alignment."""

    def __init__(self, spec, space_after: bool = False) -> None:
        self.map, self.spec, self.space_after = CharacterMap(spec.precompiled_charsmap), spec, space_after
        self.space = SPACE if spec.escape_whitespaces else b" "

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them, and for the end, the place in the UTF-8 text."""
        data = text.encode()
        if self.map.units or self.spec.remove_extra_whitespaces:
            parts = self._parts(data)
        else:  # only spaces change
            width = np.where(np.frombuffer(data, np.uint8) == 32, len(self.space), 1)
            parts = [(data.replace(b" ", self.space), np.repeat(np.arange(len(data)), width))] if data else []
        if not parts:
            return b"", np.array([len(data)])
        if self.spec.add_dummy_prefix:
            at = len(data) if self.space_after else int(parts[0][1][0])
            parts.insert(len(parts) if self.space_after else 0, (self.space, np.full(len(self.space), at)))
        end = len(data) if not self.spec.remove_extra_whitespaces else self.end
        return b"".join(p[0] for p in parts), np.concatenate([*(p[1] for p in parts), [end]])

    def _parts(self, data: bytes) -> list[tuple[bytes, np.ndarray]]:
        parts, at, after_space = [], 0, self.spec.remove_extra_whitespaces
        self.end = len(data)
        while at < len(data):
            first = data[at]
            new, length = self.map.longest(data, at) or (None, 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0))
            new = data[at : at + length] if new is None else new
            if after_space:
                new = new.lstrip(b" ")
            if new:
                after_space = self.spec.remove_extra_whitespaces and new.endswith(b" ")
                new = new.replace(b" ", self.space)
                parts.append((new, np.full(len(new), at)))
            at += length
        while self.spec.remove_extra_whitespaces and parts and parts[-1][0].endswith(self.space):
            kept, places = parts.pop()
            self.end = int(places[0])
            kept = kept[: -len(self.space)]
            if kept:
                parts.append((kept, places[: len(kept)]))
        return parts


class PieceEncoder:
    """A SentencePiece model with the byte span of every piece."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        self.normalizer = Normalizer(proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix)
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.sizes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of each piece in the UTF-8 text."""
        which = np.array(ids, np.int64)
        sizes = self.sizes[which]
        if (which == self.model.unk_id()).any():  # an unknown piece is as long as what it stands for
            pieces = self.model.encode(text, out_type="immutable_proto").pieces
            sizes = np.array([n if i != self.model.unk_id() else len(p.piece.encode()) for n, i, p in zip(sizes, ids, pieces, strict=True)])
        _, places = self.normalizer.normalize(text)
        ends = np.cumsum(sizes)
        return places[ends - sizes], places[ends]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The model of this Python worker for ``path``, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode each row of ``documents`` (``doc_id``, ``text``; other columns are ignored) and decode it again.

    ``model`` is a SentencePiece model file that every executor can open.
    Returns ``doc_id, ids, starts, ends`` (the bytes of the UTF-8 text that
    each piece covers) and ``decoded``, the text that the ids stand for. A null
    or empty text has no pieces and decodes to an empty text. Rows that repeat a
    doc_id keep a row each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, numbers = piece_encoder(model), pa.list_(pa.int32())
        for batch in text_slices(batches, max_bytes=1_000_000):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = encoder.encode(texts)
            spans = [encoder.spans(t, i) for t, i in zip(texts, ids, strict=True)]
            columns = [pa.array(ids, numbers), *[pa.array([s[k] for s in spans], numbers) for k in (0, 1)]]
            decoded = pa.array(encoder.model.decode(ids, num_threads=1), pa.string())
            yield pa.record_batch([batch.column("doc_id"), *columns, decoded], ["doc_id", "ids", "starts", "ends", "decoded"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>, decoded string"
    )
