"""Web pages as WARC archives with a two-level capture index.

Captures are sorted by the key of their URL, host names reversed so that a domain's pages lie
together, and written to one archive for each range of keys. Beside each archive lies an index of
the same order: compressed blocks of captures, then a sparse directory with the first key of each
block. A capture is found by binary search among archives, in the directory and in one block, and
read from the archive as a single range.

Pages with equal payloads are stored once; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import stored
from folio.session import ship_package, shuffle_partitions

#: Payloads of fewer bytes are stored each time.
LEAST_SHARED_BYTES = 1000
#: Captures in a block of the index.
BLOCK_CAPTURES = 512
CAPTURED_AT = "1970-01-01T00:00:00Z"
_GZIP = 16 + zlib.MAX_WBITS
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The URL without scheme, user, port and fragment, its host in lower case and reversed: ``com,example,www)/path``."""
    pattern = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*).*$"
    whole = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(whole, pattern, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(whole, pattern, 2))


def _place(key: str, page_id: int | None) -> tuple[bytes, int]:
    """What captures are sorted by; bytes compare as Spark compares strings, and a missing id comes first."""
    return key.encode("utf-8"), -(1 << 63) if page_id is None else page_id


def warc_record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, at: str) -> bytes:
    """One record: a response with its payload or, given the page it repeats, a revisit without."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", name(page_id)),
        ("WARC-Date", at),
        # Line breaks would end the field.
        ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"),
        *([("WARC-Profile", _PROFILE), ("WARC-Refers-To", name(refers_to))] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The fields of one record and its payload, which is None in a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(name) if (name := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": page("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if response else None,
    }


_ARCHIVES = "archive string, first_key string, first_id long, directory_at long, directory_bytes long"


def write_archives(pages: DataFrame, out_dir: str, captured_at: str = CAPTURED_AT) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder ``out_dir``.

    The payload is the html in UTF-8; null is empty. Of payloads that are equal and have at least
    :data:`LEAST_SHARED_BYTES`, the one with the largest ``page_id`` is a response and the others
    revisit it. Rows without a ``page_id`` or URL are captures like all others. All executors must
    reach the folder; only archives listed by finished tasks are ever read.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = stored(shared.select("digest", "first"), "shared-payloads")
    refers_to = F.when((F.octet_length("payload") >= LEAST_SHARED_BYTES) & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    captures = rows.join(known, "digest", "left").select(
        url_key(F.col("url")).alias("key"), "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pafs.FileSystem.from_uri(out_dir)
        name, at, lines, blocks, directory = uuid.uuid4().hex, 0, [], [], []
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return

        def end_block() -> None:
            directory.append([*lines[0][:2], sum(map(len, blocks))])
            blocks.append(zlib.compress(json.dumps(lines).encode()))
            lines.clear()

        with fs.open_output_stream(f"{folder}/{name}.warc.gz", compression=None) as archive:
            for batch in (b for some in ([first], batches) for b in some):
                for key, page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    packer = zlib.compressobj(4, wbits=_GZIP)
                    record = packer.compress(warc_record(page_id, url, payload, digest, refers_to, captured_at)) + packer.flush()
                    archive.write(record)
                    lines.append([key, page_id, at, len(record)])
                    at += len(record)
                    if len(lines) == BLOCK_CAPTURES:
                        end_block()
        if lines:
            end_block()
        packed = zlib.compress(json.dumps(directory).encode())
        with fs.open_output_stream(f"{folder}/{name}.index", compression=None) as index:
            for block in [*blocks, packed]:
                index.write(block)
        row = [name, directory[0][0], directory[0][1], sum(map(len, blocks)), len(packed)]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in _ARCHIVES.split(", ")])

    ranged = captures.repartitionByRange(shuffle_partitions(pages.sparkSession), "key", "page_id")
    ranged.sortWithinPartitions("key", "page_id").mapInArrow(write, _ARCHIVES).write.parquet(f"{out_dir}/archives")


class CaptureReader:
    """Finds captures in the archives of a folder, given the rows that describe the archives."""

    def __init__(self, in_dir: str, archives: list[tuple]):
        self._fs, self._folder = pafs.FileSystem.from_uri(in_dir)
        self._archives = sorted((_place(key, page_id), name, at, size) for name, key, page_id, at, size in archives)
        self._open, self._block_of, self._last = None, None, None

    def _open_archive(self, number: int) -> None:
        _, name, at, size = self._archives[number]
        self._index = self._fs.open_input_file(f"{self._folder}/{name}.index")
        self._archive = self._fs.open_input_file(f"{self._folder}/{name}.warc.gz")
        directory = json.loads(zlib.decompress(self._index.read_at(size, at)))
        self._starts = [_place(key, page_id) for key, page_id, _ in directory]
        self._ends = [start for _, _, start in directory[1:]] + [at]
        self._begins = [start for _, _, start in directory]
        self._open, self._block_of = number, None

    def _open_block(self, number: int) -> None:
        begin, end = self._begins[number], self._ends[number]
        self._lines = json.loads(zlib.decompress(self._index.read_at(end - begin, begin)))
        self._places = [_place(key, page_id) for key, page_id, _, _ in self._lines]
        self._block_of = number

    def find(self, key: str, page_id: int | None) -> dict | None:
        """The capture with this key and id, or None. Asked again at once, the next one alike."""
        place = _place(key, page_id)
        if not self._archives:
            return None
        if place == self._last:
            return self._next(place)
        self._last = place
        # The first capture alike may end the archive or block before the one that starts with its place.
        number = max(0, bisect_left(self._archives, (place,)) - 1)
        if number != self._open:
            self._open_archive(number)
        number = max(0, bisect_left(self._starts, place) - 1)
        if number != self._block_of:
            self._open_block(number)
        self._at = bisect_left(self._places, place) - 1
        return self._next(place)

    def _next(self, place: tuple[bytes, int]) -> dict | None:
        self._at += 1
        while self._at == len(self._lines):
            if self._block_of + 1 < len(self._starts):
                self._open_block(self._block_of + 1)
            elif self._open + 1 < len(self._archives):
                self._open_archive(self._open + 1)
                self._open_block(0)
            else:
                return None
            self._at = 0
        if self._places[self._at] != place:
            return None
        _, _, at, size = self._lines[self._at]
        return read_record(zlib.decompress(self._archive.read_at(size, at), _GZIP))


def read_captures(captures: DataFrame, in_dir: str) -> DataFrame:
    """The archived capture of every row of ``captures`` (``page_id``, ``url``).

    Returns ``page_id, record_type, refers_to, payload_digest, payload_bytes, payload``. The digest
    is the hexadecimal SHA-1 and, like the number of bytes, that of the full payload also for a
    revisit, whose ``payload`` is null. Rows without a capture are left out; rows alike in URL and
    id get one of their captures each.
    """
    spark = captures.sparkSession
    ship_package(spark)
    # One row for each task that wrote an archive.
    archives = [tuple(row) for row in spark.read.schema(_ARCHIVES).parquet(f"{in_dir}/archives").collect()]
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string()}
    schema = pa.schema([*kinds.items(), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = CaptureReader(in_dir, archives)
        for batch in batches:
            found = map(reader.find, batch.column(0).to_pylist(), batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pylist([capture for capture in found if capture], schema=schema)

    asked = captures.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"))
    ranged = asked.repartitionByRange(shuffle_partitions(spark), "key", "page_id").sortWithinPartitions("key", "page_id")
    return ranged.mapInArrow(
        read,
        "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary",
    )
