"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ascending id order, each followed by an end id, and
laid end to end in rows of fixed length. A file holds one range of ids:

* ``ids``  - fixed-size list of token ids (16 bits where the vocabulary fits);
* ``real`` - fixed-size list of bits, false for the padding of the last row;
* ``last`` - fixed-size list of bits, true at each document's end id;
* ``doc_ids`` - the ids of the documents that end in the row.

The files are uncompressed Arrow IPC files, so a trainer can map one into
memory and take any row without copying.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostar.llm.encoding import DEFAULT_TOKENIZER, encoder
from immostar.llm.tables import documents
from immostar.sources.scratch import shared_folder, stored

ROWS_PER_BATCH = 256


class _Rows:
    """Cuts a stream of documents into Arrow batches of fixed-length rows."""

    def __init__(self, length: int, wide: bool):
        self.length = length
        self.kind = np.uint32 if wide else np.uint16
        self.schema = pa.schema(
            {
                "ids": pa.list_(pa.from_numpy_dtype(self.kind), length),
                "real": pa.list_(pa.bool_(), length),
                "last": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self.parts: list[np.ndarray] = []
        self.ends: list[int] = []
        self.names: list[int | None] = []
        self.held = self.total = 0

    def add(self, name: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.kind))
        self.held += len(ids)
        self.total += len(ids)
        self.ends.append(self.held - 1)
        self.names.append(name)

    def take(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """Full batches, or all that is left, padded to whole rows."""
        size = self.length * ROWS_PER_BATCH
        if not self.held or (self.held < size and not everything):
            return
        ids, ends = np.concatenate(self.parts), np.array(self.ends, np.int64)
        at = done = 0
        while self.held - at >= size or (everything and at < self.held):
            part = ids[at : at + size]
            rows = -(-len(part) // self.length)
            real, last = np.arange(rows * self.length) < len(part), np.zeros(rows * self.length, bool)
            upto = int(np.searchsorted(ends, at + len(part)))
            own = ends[done:upto] - at
            last[own] = True
            counts = np.searchsorted(own, np.arange(rows + 1) * self.length)
            names = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(self.names[done:upto], pa.int64()))
            fixed = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (np.pad(part, (0, len(real) - len(part))), real, last)]
            yield pa.RecordBatch.from_arrays([*fixed, names], schema=self.schema)
            at, done = at + len(part), upto
        self.parts, self.held = [ids[at:]], self.held - at
        self.ends, self.names = (ends[done:] - at).tolist(), self.names[done:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = DEFAULT_TOKENIZER, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Write the files of ``docs`` (integer ``doc_id``, ``text``) to ``folder``, which all
    executors must reach. Returns one row for each file: ``part`` (files in
    ascending order of document ids), ``path``, ``n_tokens``, ``n_documents``.

    Null texts are empty and give the end id alone; null ids come first; rows
    with equal ids lie side by side in order of their text. A file appears
    under its name only when complete, so a repeated task replaces it whole."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, False)
        task = TaskContext.get()
        rows = _Rows(length, encode.tokenizer.get_vocab_size() > 1 << 16)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{task.partitionId():06d}.arrow"
        draft = f"{name}.{task.taskAttemptId()}"
        end, n = np.array([end_id], np.uint32), 0
        with store.open_output_stream(draft) as out, pa.ipc.new_file(out, rows.schema) as file:
            for batch in batches:
                names, texts = batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "").to_pylist()
                for lo in range(0, len(names), 500):
                    for doc, ids in zip(names[lo : lo + 500], encode(texts[lo : lo + 500])):
                        rows.add(doc, np.concatenate([np.frombuffer(ids, "<u4"), end]))
                        n += 1
                    for full in rows.take():
                        file.write_batch(full)
            for rest in rows.take(everything=True):
                file.write_batch(rest)
        if not n:
            store.delete_file(draft)
            return
        store.move(draft, name)
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": f"part-{task.partitionId():06d}.arrow", "n_tokens": rows.total, "n_documents": n}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part long, path string, n_tokens long, n_documents long"), "token-files-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document as the files hold it: ``doc_id``, ``start`` (ids before
    it, over all files), ``n_tokens`` with the end id, ``ids_crc32`` and the
    sequence row ``row`` of its file ``path`` in which it starts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (f for batch in batches for f in batch.to_pylist()):
            start, rest, row_ids = file["before"], np.empty(0, np.uint32), 0
            with store.open_input_file(f"{root}/{file['path']}") as source, pa.ipc.open_file(source) as rows:
                for k in range(rows.num_record_batches):
                    batch = rows.get_batch(k)
                    row_ids = batch.schema.field("ids").type.list_size
                    flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
                    ids = np.concatenate([rest, flat("ids")[flat("real")].astype("<u4")])
                    ends = np.flatnonzero(flat("last")) + len(rest) + 1
                    out, at = [], 0
                    for doc, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
                        out.append((doc, start, end - at, zlib.crc32(ids[at:end]), (start - file["before"]) // row_ids, file["path"]))
                        start, at = start + end - at, end
                    rest = ids[at:]
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(x) if i else pa.array(x, pa.int64()) for i, x in enumerate(zip(*out))], ["doc_id", "start", "n_tokens", "ids_crc32", "row", "path"])

    # One row for each file: small enough for one running sum.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", before.alias("before")).repartition(spread).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, row long, path string")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token files in the shared folder and list the
    documents as read back from them."""
    return files_and_index(documents(spark, data_dir))


def files_and_index(docs: DataFrame) -> DataFrame:
    """Write token files to a new shared folder and read them back."""
    folder = shared_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder), folder)
