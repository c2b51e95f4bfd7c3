"""Packing: token sequences of bounded length filled from many examples.

An example needs room in three respects at once: tokens, segments and tokens
that bear loss. Each goes to the open sequence whose free room suits it best,
measured by the dot product of what the example needs and what is free.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..sources.tables import read
from .byte_tokens import IDS, slices, word_tokenizer


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how many sequences a task fills at a time."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024
    open_sequences: int = 8


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of an example."""

    example: object
    ids: np.ndarray
    start: int
    total: int
    prompt: int

    def loss(self, length: int | None = None) -> int:
        """How many of the first ``length`` tokens bear loss: those after the prompt."""
        end = self.start + (len(self.ids) if length is None else length)
        return max(0, end - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = Piece(self.example, self.ids[:length], self.start, self.total, self.prompt)
        return head, Piece(self.example, self.ids[length:], self.start + length, self.total, self.prompt)

    def fitting(self, tokens: int, loss_tokens: int) -> int:
        """How many of the leading tokens fit into so much free room."""
        free_of_loss = max(0, self.prompt - self.start)
        return min(len(self.ids), tokens, free_of_loss + loss_tokens)


@dataclass
class Sequence:
    tokens: int
    segments: int
    loss_tokens: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens -= len(piece.ids)
        self.segments -= 1
        self.loss_tokens -= piece.loss()

    def full(self) -> bool:
        return not (self.tokens and self.segments)


class Packer:
    """Places the examples of one task; full sequences leave through ``done``."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits, cut
        self.open: list[Sequence] = []
        self.done: list[Sequence] = []

    def _new(self) -> Sequence:
        return Sequence(self.limits.tokens, self.limits.segments, self.limits.loss_tokens)

    def _best(self, piece: Piece) -> Sequence | None:
        """The open sequence with room for the piece whose free room suits it best."""
        size, loss, top = len(piece.ids), piece.loss(), self.limits
        need = (size / top.tokens ** 2, 1 / top.segments ** 2, loss / top.loss_tokens ** 2)
        fit = [s for s in self.open if s.tokens >= size and s.loss_tokens >= loss]
        return max(fit, default=None,
                   key=lambda s: need[0] * s.tokens + need[1] * s.segments + need[2] * s.loss_tokens)

    def _put(self, sequence: Sequence, piece: Piece) -> None:
        sequence.add(piece)
        if sequence.full():
            if sequence in self.open:
                self.open.remove(sequence)
            self.done.append(sequence)
        elif sequence not in self.open:
            self.open.append(sequence)

    def place(self, piece: Piece) -> None:
        top = self.limits
        while True:
            whole = piece.fitting(top.tokens, top.loss_tokens) == len(piece.ids)
            home = self._best(piece) if whole else None
            if home is None and whole and (len(self.open) < top.open_sequences or not self.cut):
                if len(self.open) >= top.open_sequences:
                    self.done.append(self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i].tokens)))
                home = self._new()
            if home is not None:
                return self._put(home, piece)
            if whole:  # no room anywhere: fill one sequence up and go on with the rest
                home = max(self.open, key=lambda s: piece.fitting(s.tokens, s.loss_tokens))
            else:
                home = self._new()
            size = piece.fitting(home.tokens, home.loss_tokens)
            if size == 0:  # only its room for loss is used up
                self.open.remove(home)
                self.done.append(home)
                continue
            head, piece = piece.cut(size)
            self._put(home, head)

    def finish(self) -> None:
        """Closes what is open; where cutting is allowed, fills it up in turn first."""
        rest, self.open = self.open, []
        if not self.cut:
            self.done += rest
            return
        current = self._new()
        for piece in (p for s in rest for p in s.pieces):
            while len(piece.ids):
                size = piece.fitting(current.tokens, current.loss_tokens)
                if size and not current.full():
                    head, piece = piece.cut(size)
                    current.add(head)
                else:
                    self.done.append(current)
                    current = self._new()
        if current.pieces:
            self.done.append(current)


def pack(examples: DataFrame, tokenizer: str, end_of_text: int, end_id: int | None = None,
         limits: Limits | None = None, cut: bool = True,
         id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """``examples`` tokenized and packed into sequences of at most ``limits.tokens``.

    ``tokenizer`` is a rank file in which ``end_of_text`` is the id of the
    string ``<|endoftext|>``; ``end_id`` closes each example (``end_of_text``
    if not given). A prompt, where there is one, stands before the text and
    bears no loss. With ``cut``, an example may be split over sequences, which
    leaves next to no padding; without it each stays whole, and one beyond the
    limits raises ``ValueError``.

    Returns a row per piece: the id column, start (tokens of the example
    before it), length, ids (little-endian unsigned 32-bit), loss_tokens,
    example_tokens, sequence_id and offset in the sequence. NULL texts and
    prompts count as empty, so that only ``end_id`` is packed; NULL and
    repeated ids are kept as they are. Each task packs its own rows.
    """
    limits = limits or Limits()
    end = np.array([end_of_text if end_id is None else end_id], IDS)
    prompt = F.col(prompt_column) if prompt_column else F.lit(None).cast("string")
    rows = examples.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), prompt.alias("prompt"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType)] + [
        T.StructField(name, T.BinaryType() if name == "ids" else T.LongType())
        for name in ("start", "length", "ids", "loss_tokens", "example_tokens", "sequence_id", "offset")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer, end_of_text).encode
        packer = Packer(limits, cut)
        next_id = TaskContext.get().partitionId() << 32
        id_type = None

        def finished() -> pa.RecordBatch:
            nonlocal next_id
            out = []
            for sequence in packer.done:
                offset = 0
                for p in sequence.pieces:
                    out.append((p.example, p.start, len(p.ids), p.ids.tobytes(), p.loss(), p.total, next_id, offset))
                    offset += len(p.ids)
                next_id += 1
            packer.done = []
            columns = list(zip(*out)) or [()] * 8
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for first, last in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                ids, at = encode(part.column(1))
                if prompt_column:
                    prompt_ids, prompt_at = encode(part.column(2))
                for i, example in enumerate(part.column(0).to_pylist()):
                    before = prompt_ids[prompt_at[i]:prompt_at[i + 1]] if prompt_column else end[:0]
                    whole = np.concatenate((before, ids[at[i]:at[i + 1]], end))
                    piece = Piece(example, whole, 0, len(whole), len(before))
                    if not cut and piece.fitting(limits.tokens, limits.loss_tokens) < len(whole):
                        raise ValueError(f"example {example} has {len(whole)} tokens, beyond the limits of a sequence")
                    packer.place(piece)
                if packer.done:
                    yield finished()
        packer.finish()
        if packer.done:
            yield finished()

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where does each part of each document lie when all are packed for training?

    ``tokenizer`` is a byte-level rank file whose next free id is that of the
    end-of-text string; by default the one of 50,256 ranks in TOKENIZER_DIR.
    """
    return piece_report(read(spark, tables_dir, "documents"), tokenizer)


def piece_report(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of packed ``documents``, with a checksum in place of their ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack(documents, tokenizer, end_of_text=50_256, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens")
