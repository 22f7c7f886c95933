"""Byte-level BPE on SentencePiece: encoding texts to token ids and decoding ids to bytes.

A vocabulary of byte strings with merge ranks is serialised directly as a SentencePiece BPE model:
each byte is mapped to a printable character, a piece's score is its negative rank, and nothing is
normalised. Texts are split into pre-tokens by the vocabulary's pattern, each pre-token is encoded
by that model, and decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from folio.llm.chunks import ChunkEncoder, in_small_batches
from folio.session import ship_package

#: How the vocabulary's texts are split before merging; a run of letters, digits or signs takes one space before it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A printable character for every byte, from a range that holds neither white space nor SentencePiece's own signs.
_CHARACTERS = "".join(map(chr, range(0x4E00, 0x4F00)))
_TO_CHARACTERS = dict(enumerate(_CHARACTERS))
_TO_BYTES = {ord(c): b for b, c in enumerate(_CHARACTERS)}


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks, which run from 0 without gaps."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    model = sentencepiece_model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(_TO_CHARACTERS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes and decodes with a serialised model of :func:`sentencepiece_model`."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern)
        n = self._pieces.get_piece_size() - 1
        self._bytes = [bytes(self._pieces.id_to_piece(i).translate(_TO_BYTES), "latin-1") for i in range(n)]
        self._packed = {token: array("I", [i]).tobytes() for i, token in enumerate(self._bytes)}
        self.encode = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        parts = [[p.encode("utf-8") for p in self._split.findall(chunk.decode("utf-8"))] for chunk in chunks]
        # A pre-token that is itself in the vocabulary is that token, whatever the merges would give.
        rest = list({p for some in parts for p in some if p not in self._packed})
        merged = self._pieces.encode([p.decode("latin-1").translate(_TO_CHARACTERS) for p in rest], num_threads=1)
        packed = self._packed | {p: array("I", ids).tobytes() for p, ids in zip(rest, merged)}
        return [b"".join(packed[p] for p in some) for some in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed little-endian unsigned 32-bit ``ids`` stand for."""
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _byte_bpe(model: bytes, pattern: str) -> ByteBpe:
    """The codec of a worker process, which is built once for all its tasks."""
    return ByteBpe(model, pattern)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a binary column ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    A null text is encoded as an empty one, to no ids. Special tokens' strings are ordinary text.
    All other columns stay as they are, except that a column already named ``ids`` is replaced.
    """
    return _with_binary(docs, "text", "ids", sentencepiece_model(ranks), pattern, encoding=True)


def decode_ids(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a binary column ``decoded``: the bytes that ``ids`` stand for (null ids: none)."""
    return _with_binary(docs, "ids", "decoded", sentencepiece_model(ranks), pattern, encoding=False)


def _with_binary(docs: DataFrame, source: str, target: str, model: bytes, pattern: str, encoding: bool) -> DataFrame:
    ship_package(docs.sparkSession)

    def coded(batches: Iterator[pa.RecordBatch], bpe: ByteBpe) -> Iterator[pa.RecordBatch]:
        for batch in in_small_batches(batches):
            values = (v.as_py() or b"" for v in batch.column(batch.num_columns - 1))
            made = bpe.encode(values) if encoding else map(bpe.decode, values)
            arrays = [*batch.columns[:-1], pa.array(list(made), pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:-1], target])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _byte_bpe(model, pattern)
        yield from coded(batches, bpe)
        # The worker process lives on, and what it holds is missing to the steps that follow.
        bpe.encode.forget()
        pa.default_memory_pool().release_unused()

    rows = docs.drop(target).withColumn(f"{source} as bytes", F.col(source).cast("binary"))
    schema = docs.drop(target).schema.add(target, "binary")
    return rows.mapInArrow(run, schema)
