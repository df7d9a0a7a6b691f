"""Token ids of a corpus in Arrow stream files of equal-length sequences.

Each task writes a stretch of the corpus as two stream files. One holds the ids
of all its texts, end to end, cut into sequences of equal length, with a mask
that tells ids from padding. All its batches take the same number of bytes, so
any sequence is found by arithmetic and read without a copy. The other says
where each text begins.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.llm.bpe import word_tokenizer_path
from plenum.llm.frames import keep, load, slices
from plenum.llm.word_encoder import shared_encoder
from plenum.workdir import shared_dir

#: Ids of a sequence, and sequences of a batch.
SEQUENCE_IDS, BATCH_SEQUENCES = 2048, 64
#: Ids after which a writer starts a new pair of files.
FILE_IDS = 100_000_000
#: Id that ends each text.
END_ID = 1


class Writer:
    """Writes texts to a new pair of files, ``<name>.sequences`` and ``<name>.texts``."""

    def __init__(self, store: fs.FileSystem, path: str, kind: np.dtype, id_type: pa.DataType, length: int):
        self.length, self.n_ids, self.waiting, self.n_waiting = length, 0, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.texts_schema = pa.schema([("id", id_type), ("start", pa.int64()), ("n_ids", pa.int64())])
        self.files = [store.open_output_stream(f"{path}.{part}", compression=None) for part in ("sequences", "texts")]
        self.sequences = pa.ipc.new_stream(self.files[0], self.schema)
        self.texts = pa.ipc.new_stream(self.files[1], self.texts_schema)

    def add(self, names: pa.Array, ids: list[np.ndarray]) -> None:
        """Append texts with their ids."""
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = self.n_ids + np.cumsum(sizes) - sizes
        self.texts.write_batch(pa.record_batch([names, pa.array(starts), pa.array(sizes)], schema=self.texts_schema))
        self.waiting += ids
        self.n_ids += int(sizes.sum())
        self.n_waiting += int(sizes.sum())
        if self.n_waiting >= BATCH_SEQUENCES * self.length:
            self._flush(self.n_waiting // (BATCH_SEQUENCES * self.length))

    def _flush(self, batches: int) -> None:
        size, data = BATCH_SEQUENCES * self.length, np.concatenate(self.waiting)
        for i in range(batches):
            self._write(data[i * size:(i + 1) * size], size)
        self.waiting, self.n_waiting = [data[batches * size:].copy()], len(data) - batches * size

    def _write(self, ids: np.ndarray, size: int) -> None:
        mask = np.arange(size) < len(ids)
        ids = np.concatenate([ids, np.zeros(size - len(ids), ids.dtype)])
        self.sequences.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:  # the last batch is as long as all others, so that it is found like them
            self._write(np.concatenate(self.waiting), BATCH_SEQUENCES * self.length)
        for stream in (self.sequences, self.texts, *self.files):
            stream.close()


class Sequences:
    """Random access to the sequences of a file: batches are mapped, not copied, where the store allows it."""

    def __init__(self, store: fs.FileSystem, path: str):
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        self.file = store.open_input_file(path)
        self.schema = pa.ipc.read_schema(pa.ipc.read_message(self.file))
        self.length = self.schema.field("ids").type.list_size
        self.first = self.file.tell()
        pa.ipc.read_message(self.file)
        self.size = self.file.tell() - self.first

    def batch(self, number: int) -> pa.RecordBatch:
        """The batch with this number."""
        self.file.seek(self.first + number * self.size)
        data = self.file.read_buffer(self.size)
        return pa.ipc.read_record_batch(pa.ipc.read_message(data), self.schema)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        ids, mask = (self.batch(batch)[c][row].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, n_ids: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, batch by batch."""
        size = BATCH_SEQUENCES * self.length
        while n_ids:
            number, at = divmod(start, size)
            part = self.batch(number)["ids"].flatten()[at:at + n_ids].to_numpy()
            yield part
            start, n_ids = start + len(part), n_ids - len(part)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = END_ID,
                      length: int = SEQUENCE_IDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts in ascending order of their ids and write them, each followed by ``end_id``.

    Returns one row per pair of files: ``path`` (without its endings),
    ``n_ids`` and ``start``, the number of ids in all files before it. The files
    go to ``folder`` (by default a new one under the shared checkpoint folder),
    which all executors must reach. A task that is run again writes new files;
    the rows name only those of tasks that succeeded. Null and empty texts have
    the end id alone. Rows without an id come first; rows that repeat an id are
    ordered by a hash of their text.
    """
    folder = folder or f"{shared_dir(documents.sparkSession)}/plenum/llm/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        encoder, out, found = shared_encoder(tokenizer_path), None, []
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], kind)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in slices(texts):
                if out is None or out.n_ids >= FILE_IDS:
                    if out is not None:
                        out.close()
                    name = f"tokens-{uuid.uuid4().hex}"
                    out = Writer(store, f"{root}/{name}", kind, batch["id"].type, length)
                    found.append((name, out))
                out.add(batch["id"][part.start:part.stop],
                        [np.concatenate([x.astype(kind), end]) for x in encoder.encode(texts[part])])
        if out is not None:
            out.close()
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"task": [task] * len(found), "number": list(range(len(found))), "path": [f"{folder}/{n}" for n, _ in found],
             "n_ids": [w.n_ids for _, w in found]},
            pa.schema([("task", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("n_ids", pa.int64())]))

    order = ["id", "hash", "row"]  # many rows may lack an id or share one
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"),
                            F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    files = keep(rows.select("id", "text").mapInArrow(write, "task long, number long, path string, n_ids long"), "token-files")
    before = F.sum("n_ids").over(Window.orderBy("task", "number")) - F.col("n_ids")  # a few hundred MB stand behind each row
    return files.select("path", "n_ids", before.alias("start"))


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """The texts in the files that ``files`` lists.

    Returns ``id``, ``start`` (the number of ids of all texts before it),
    ``n_tokens`` with the end id, and ``ids_crc32``, the checksum of the ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                sequences = None
                with store.open_input_stream(f"{name}.texts", compression=None) as source:
                    for texts in pa.ipc.open_stream(source):
                        sequences = sequences or Sequences(store, f"{name}.sequences")
                        yield pa.RecordBatch.from_arrays(
                            [texts["id"], pc.add(texts["start"], start), texts["n_ids"],
                             pa.array(checksums(sequences, texts["n_ids"].to_numpy(), texts["start"][0].as_py()))],
                            ["id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")


def checksums(sequences: Sequences, sizes: np.ndarray, start: int) -> np.ndarray:
    """Checksum of the ids of neighbouring texts with these ``sizes``, the first of which begins at ``start``."""
    found, text, left = np.zeros(len(sizes), np.int64), 0, int(sizes[0])
    for part in sequences.ids(start, int(sizes.sum())):
        data, at = memoryview(part.astype("<u4")).cast("B"), 0
        while at < len(data):
            taken = min(4 * left, len(data) - at)
            found[text] = zlib.crc32(data[at:at + taken], int(found[text]))
            at, left = at + taken, left - taken // 4
            if not left and text + 1 < len(sizes):
                text += 1
                left = int(sizes[text])
    return found


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then list the texts as they are read back."""
    documents = load(spark, folder, "documents")
    files = write_token_files(documents, word_tokenizer_path())
    files = files.repartitionByRange(max(1, files.count()), "start")
    found = read_token_files(files, documents.schema["doc_id"].dataType.simpleString())
    return found.withColumnRenamed("id", "doc_id")
