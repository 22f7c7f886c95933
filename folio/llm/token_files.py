"""Corpora as files of compressed token ids that many tasks can write and read at once.

``write_token_files`` lays the ids of all documents, in ascending ``doc_id`` order and each closed
by an end id, into files of independently coded blocks. A block holds whole documents::

    "TOKB", documents, ids, bytes of coded ids, CRC-32 of the ids   little-endian header
    id and number of ids of each document                           signed 64-bit integers
    coded ids                                                       see :mod:`folio.llm.rans`

All blocks share one frequency table, counted over the whole corpus. The manifest beside the files
is the list of checkpoints: where each block lies and how many ids come before it. Only what a
finished task reported is in the manifest, so files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import rans
from folio.llm.chunks import WORD_STARTS, ChunkEncoder, in_small_batches
from folio.session import ship_package, shuffle_partitions

END_ID = 0
BLOCK_IDS = 1 << 18
_JOINED_CHUNKS = 2000
_HEADER = struct.Struct("<4sQQQI")
_MANIFEST = "part int, row long, file string, at long, bytes long, ids_before long, ids long"
_MANIFEST_ARROW = pa.schema(
    [("part", pa.int32()), ("row", pa.int64()), ("file", pa.string())]
    + [(name, pa.int64()) for name in ("at", "bytes", "ids_before", "ids")]
)
#: Stands for a missing document id inside a block.
_NO_ID = -(1 << 63)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of a worker process, which keeps what it remembers from task to task."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    # A token's string has one character for each of its bytes.
    lengths = np.array([len(tokenizer.id_to_token(i) or "") for i in range(size)])

    def encode(chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk. One long text costs far less than its chunks, so those that may follow another are joined."""
        follow = [chunk[:2] in WORD_STARTS for chunk in chunks]
        joined = list(compress(chunks, follow))
        alone = [chunk for chunk, follows in zip(chunks, follow) if not follows]
        encoded = tokenizer.encode_batch_fast([chunk.decode("utf-8") for chunk in alone], add_special_tokens=False)
        packed = {chunk: np.array(e.ids, "<u4").tobytes() for chunk, e in zip(alone, encoded)}
        for at in range(0, len(joined), _JOINED_CHUNKS):
            some = joined[at : at + _JOINED_CHUNKS]
            text = b"".join(some).decode("utf-8")
            ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum(list(map(len, some)))
            cuts = (4 * np.searchsorted(np.cumsum(lengths[ids]), ends, "right")).tolist()
            every = ids.tobytes()
            packed.update(zip(some, (every[a:b] for a, b in zip([0, *cuts], cuts))))
        return [packed[chunk] for chunk in chunks]

    return ChunkEncoder(encode, limit=900_000)


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """``(part, row, doc_id, ids)`` in ascending ``doc_id`` order over the parts and their rows.

    ``ids`` are little-endian unsigned 16-bit integers where the vocabulary allows it, else 32-bit.
    """
    ship_package(docs.sparkSession)
    width = _id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        end = np.array([end_id], width).tobytes()
        for batch in in_small_batches(batches, 2000):
            packed = encode(t.as_py() or b"" for t in batch.column(3))
            ids = [np.frombuffer(p, "<u4").astype(width).tobytes() + end for p in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], ["part", "row", "doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    numbered = ordered.select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    return numbered.mapInArrow(run, "part int, row long, doc_id long, ids binary")


def id_counts(tokens: DataFrame, tokenizer_json: str) -> np.ndarray:
    """How often each id occurs over all rows; one number for each id of the vocabulary."""
    width, n = _id_type(tokenizer_json), _vocabulary_size(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            ids = b"".join(batch.column(0).to_pylist())
            total += np.bincount(np.frombuffer(ids, width), minlength=n)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = np.zeros(n, np.int64)
    for id_, times in counted.collect():  # one row for each id of the vocabulary at most
        counts[id_] = times
    return counts


def write_token_files(docs: DataFrame, tokenizer_json: str, out_dir: str, end_id: int = END_ID) -> None:
    """Write the ids of every document's ``text`` to a new folder ``out_dir``, which all executors must reach.

    ``tokenizer_json`` is a byte-level tokenizer's JSON. Each document's ids are followed by
    ``end_id``; a null or empty text is the end id alone. Documents without a ``doc_id`` come
    first, and rows that repeat one follow each other. An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    tokenized(docs, tokenizer_json, end_id).write.option("compression", "zstd").parquet(f"{out_dir}/tokens")
    tokens = spark.read.parquet(f"{out_dir}/tokens")
    counts = id_counts(tokens, tokenizer_json)
    table, width = rans.FrequencyTable(counts), _id_type(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _BlockWriter(out_dir, table)
        for batch in batches:
            parts, rows, doc_ids = (batch.column(i).to_pylist() for i in range(3))
            for part, row, doc_id, ids in zip(parts, rows, doc_ids, batch.column(3)):
                writer.add(part, row, doc_id, np.frombuffer(ids.as_buffer(), width))
        yield pa.RecordBatch.from_pylist(writer.close(), schema=_MANIFEST_ARROW)

    tokens.mapInArrow(run, _MANIFEST).write.parquet(f"{out_dir}/manifest")
    spark.createDataFrame(enumerate(counts.tolist()), "id long, n long").coalesce(1).write.parquet(f"{out_dir}/counts")


class _BlockWriter:
    """Writes documents into files of blocks, one file for each run of consecutive rows."""

    def __init__(self, out_dir: str, table: rans.FrequencyTable):
        self._fs, self._folder = pafs.FileSystem.from_uri(out_dir)
        self._table, self._file, self._made = table, None, []
        self._next, self._held, self._n = None, [], 0

    def add(self, part: int, row: int, doc_id: int | None, ids: np.ndarray) -> None:
        if (part, row) != self._next:
            self._end_file()
            name = f"ids-{part:06d}-{row:016d}-{uuid.uuid4().hex}.tok"
            self._file = self._fs.open_output_stream(f"{self._folder}/{name}")
            self._of = {"part": part, "row": row, "file": name}
            self._at = self._before = 0
        self._next = (part, row + 1)
        self._held.append((_NO_ID if doc_id is None else doc_id, ids))
        self._n += len(ids)
        if self._n >= BLOCK_IDS:
            self._end_block()

    def _end_block(self) -> None:
        if not self._held:
            return
        ids = np.concatenate([ids for _, ids in self._held])
        documents = np.array([(doc_id, len(ids)) for doc_id, ids in self._held], "<i8")
        data = rans.encode(ids, self._table)
        head = _HEADER.pack(b"TOKB", len(documents), len(ids), len(data), zlib.crc32(ids.astype("<u4")))
        size = self._file.write(head + documents.tobytes() + data)
        self._made.append(self._of | {"at": self._at, "bytes": size, "ids_before": self._before, "ids": len(ids)})
        self._at, self._before = self._at + size, self._before + len(ids)
        self._held, self._n = [], 0

    def _end_file(self) -> None:
        if self._file is not None:
            self._end_block()
            self._file.close()

    def close(self) -> list[dict]:
        """End the last file; the manifest's rows of all blocks."""
        self._end_file()
        return self._made


def read_token_files(spark: SparkSession, in_dir: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the folder of :func:`write_token_files`.

    ``start`` is the number of ids of all documents before it; ``ids`` are its ids with the end
    id, as packed little-endian unsigned 32-bit integers. Blocks are decoded independently over
    all tasks, and one whose checksum differs raises an error.
    """
    ship_package(spark)
    counts = spark.read.parquet(f"{in_dir}/counts").orderBy("id").collect()  # one row for each id of the vocabulary
    table = rans.FrequencyTable(np.array([n for _, n in counts], np.int64))
    manifest = spark.read.schema(_MANIFEST).parquet(f"{in_dir}/manifest")
    # The window runs over one row for each file, of which there are about as many as tasks that wrote.
    earlier = Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.groupBy("part", "row", "file").agg(F.sum("ids").alias("n"))
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    blocks = manifest.join(F.broadcast(starts), "file").select(
        "file", "at", "bytes", (F.col("file_start") + F.col("ids_before")).alias("start")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pafs.FileSystem.from_uri(in_dir)
        for batch in batches:
            for block in batch.to_pylist():
                with fs.open_input_file(f"{folder}/{block['file']}") as file:
                    documents, ids = _read_block(file.read_at(block["bytes"], block["at"]), table)
                ends = np.cumsum(documents[:, 1])
                starts = ends - documents[:, 1]
                packed = ids.astype("<u4").tobytes()
                columns = [
                    pa.array([None if i == _NO_ID else i for i in documents[:, 0].tolist()], pa.int64()),
                    pa.array(starts + block["start"]),
                    pa.array([packed[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    spread = blocks.repartition(shuffle_partitions(spark), "file", "at")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def _read_block(block: bytes, table: rans.FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    magic, n_documents, n_ids, n_bytes, crc = _HEADER.unpack_from(block)
    documents = np.frombuffer(block, "<i8", 2 * n_documents, _HEADER.size).reshape(-1, 2)
    ids = rans.decode(block[len(block) - n_bytes :], n_ids, table)
    if magic != b"TOKB" or zlib.crc32(ids.astype("<u4")) != crc:
        raise ValueError("damaged block of token ids")
    return documents, ids


def _vocabulary_size(tokenizer_json: str) -> int:
    return Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)


def _id_type(tokenizer_json: str) -> str:
    return "<u2" if _vocabulary_size(tokenizer_json) <= 1 << 16 else "<u4"
