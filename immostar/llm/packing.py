"""Pack examples of uneven length into training sequences of one length.

Packing has three limits at once: tokens, segments (examples in a sequence) and tokens that
bear loss (answers, not prompts). Each sequence begins with the example that
has waited longest. Then, of the waiting examples that fit, the one is added whose
demands have the greatest dot product with the room that is left: an
example that needs much of what there is plenty of. (Each needs one segment, so
that limit never decides between two.) When none fits, the next one is cut to
fill the rest, if cutting is allowed.

Each task packs its own rows and holds at most ``WAITING`` examples besides the
text at hand, so nothing is shuffled and memory stays bounded. What remains at
the end of a task fills sequences whose lengths are powers of two, which
trainers take without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostar.llm.tables import documents
from immostar.llm.word_ids import word_ids

TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
LENGTH = 4096
SEGMENTS = 256
WAITING = 512
#: A cut leaves at least so many tokens on both sides; a smaller gap is padded.
LEAST_PIECE = 16


class Packer:
    """Takes examples one by one and gives out full sequences: lists of
    (example, start, end) in the order of their tokens."""

    def __init__(self, length: int, segments: int, loss: int, cut: bool):
        self.length, self.segments, self.loss, self.cut = length, segments, loss, cut
        self.examples: list = []  # (example, start, end, end of its prompt), the longest waiting first
        self.needs = np.empty((2 * WAITING, 2))  # tokens and loss-bearing tokens of each

    def _part(self, item: tuple, tokens: int, loss: int) -> int:
        """How many of an example's tokens fit."""
        _, start, end, answer = item
        return min(end - start, tokens, max(answer - start, 0) + loss)

    def _wait(self, item: tuple) -> None:
        self.needs[len(self.examples)] = item[2] - item[1], item[2] - max(item[1], item[3])
        self.examples.append(item)

    def add(self, example, n: int, prompt: int = 0) -> Iterator[list]:
        """Take an example of ``n`` tokens, the first ``prompt`` without loss."""
        item = (example, 0, n, prompt)
        while item[1] < n:
            part = self._part(item, self.length, self.loss)
            if part == n - item[1] < self.length:
                self._wait(item)
                break
            yield [(example, item[1], item[1] + part)]
            item = (example, item[1] + part, n, prompt)
        if len(self.examples) >= WAITING:
            yield self._sequence()

    def _sequence(self) -> list:
        n = len(self.examples)
        needs, free = self.needs[:n], np.ones(n, bool)
        room, out, pick = np.array([self.length, self.loss], np.float64), [], 0
        scale = 1 / np.maximum(room, 1) ** 2
        while True:
            example, start, end, _ = self.examples[pick]
            out.append((example, start, end))
            free[pick] = False
            room -= needs[pick]
            fits = free & (needs[:, 0] <= room[0]) & (needs[:, 1] <= room[1])
            if len(out) == self.segments or not fits.any():
                break
            pick = int(np.where(fits, needs @ (room * scale), -1).argmax())
        left = free.nonzero()[0]
        rest = None
        if self.cut and len(left) and len(out) < self.segments and room[0] >= LEAST_PIECE:
            example, start, end, answer = item = self.examples[left[0]]
            part = self._part(item, int(room[0]), int(room[1]))
            if LEAST_PIECE <= part <= end - start - LEAST_PIECE:
                out.append((example, start, start + part))
                rest, left = (example, start + part, end, answer), left[1:]
        kept = [self.examples[i] for i in left]
        self.needs[: len(left)] = needs[left]
        self.examples = kept
        if rest:
            self._wait(rest)
        return out

    def rest(self) -> Iterator[list]:
        """All that still waits. The last sequence is cut into powers of two."""
        while self.examples:
            last = self._sequence()
            size = sum(end - start for _, start, end in last)
            if not self.cut or self.examples or size == self.length:
                yield last
                continue
            while last:
                room, out = 1 << size.bit_length() - 1, []
                size -= room
                while room:
                    example, start, end = last.pop(0)
                    part = min(room, end - start)
                    out.append((example, start, start + part))
                    room -= part
                    if start + part < end:
                        last.insert(0, (example, start + part, end))
                yield out


def packed_sequences(
    examples: DataFrame,
    tokenizer: str = TOKENIZER,
    end_id: int = 2,
    prompt: str | None = None,
    length: int = LENGTH,
    segments: int = SEGMENTS,
    loss: int | None = None,
    cut: bool = True,
) -> DataFrame:
    """Encode ``examples`` (``doc_id``, ``text``), end each with ``end_id`` and pack them.

    Returns one row for each piece: ``doc_id``, ``start`` (the example's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (all ids of its example), ``sequence_id`` and ``offset`` (its place there).

    ``prompt`` names a column of text that goes before and bears no loss. No
    sequence has more than ``length`` tokens, ``segments`` pieces, or ``loss``
    loss-bearing tokens (by default as many as tokens). With ``cut=False`` each
    example stays whole; one beyond a limit is then an error. Null texts are
    empty and give the end id alone; repeated rows are packed each; other
    columns are ignored."""
    most_loss = length if loss is None else loss

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_ids(tokenizer), Packer(length, segments, most_loss, cut)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def laid(sequences: Iterator[list]) -> None:
            nonlocal sequence, held
            for own in sequences:
                offset = 0
                for (name, ids), start, end in own:
                    rows.append((name, start, end - start, ids[start:end].tobytes(), len(ids), sequence, offset))
                    offset += end - start
                held += offset
                sequence += 1

        def batch() -> pa.RecordBatch:
            nonlocal held
            out = pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), schema.types)], schema=schema)
            rows.clear()
            held = 0
            return out

        for columns in batches:
            names = columns.column("doc_id").to_pylist()
            prompts = _rows(encode(columns.column("prompt"))) if prompt else None
            for name, ids in zip(names, _rows(encode(columns.column("text")))):
                before = next(prompts) if prompts else ids[:0]
                whole = np.concatenate([before, ids, [end_id]]).astype("<u4")
                if not cut and (len(whole) > length or len(whole) - len(before) > most_loss):
                    raise ValueError(f"example {name} has {len(whole)} tokens, more than a sequence holds")
                laid(packer.add((name, whole), len(whole), len(before)))
                if held > 1 << 20:
                    yield batch()
        laid(packer.rest())
        if rows:
            yield batch()

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")] + ([F.col(f"`{prompt}`").alias("prompt")] if prompt else [])
    return examples.select(*columns).mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _rows(blocks: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    for _, ids, bounds in blocks:
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[lo:hi]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and list the pieces with a checksum of their ids."""
    pieces = packed_sequences(documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
