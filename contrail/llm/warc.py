"""WARC archives: written one gzip member per record, read in parallel ranges.

A reader task takes a range of bytes, looks for the first bytes of a gzip
member, and decodes each find until it shows the head of a WARC record; the
task owns every record that starts inside its range and reads on past the end
to finish the last one.  So one large archive is read by many tasks without an
index.

Tasks open archives by URL through Arrow's file systems (local and shared
mounts, HDFS, object stores), which find credentials in the executors'
environment.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import new_folder, saved
from contrail.sources.tables import qualified

GZIP_START = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 18
RANGES_PER_TASK = 32  # at most; few ranges are spread over all cores
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WRITTEN = "path string, records long"
RECORDS = (
    "path string, start long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def arrow_url(url: str) -> str:
    """The name that Arrow has for a URL of Spark's."""
    scheme, colon, rest = url.partition(":")
    if not colon:
        return url
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme in ("wasb", "wasbs"):
        return f"{scheme.replace('wasb', 'abfs')}:{rest.replace('.blob.', '.dfs.', 1)}"
    return f"file:///{rest.lstrip('/')}" if scheme == "file" else url


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One whole record: a response, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    heads = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE_URN}{page_id}>"),
        ("WARC-Date", written),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        heads += [("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head = "".join(f"{name}: {value}\r\n" for name, value in heads if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(content: bytes) -> dict:
    """Fields of one decoded record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode()] = value.strip().decode()
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    stated = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": int(stated[0]) if revisit and stated else len(payload),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, written: str, smallest_revisit: int = 0) -> DataFrame:
    """Write a record for each page into archives under ``folder``.

    ``pages`` needs ``page_id`` (a long), ``url`` and ``html``; other columns
    are ignored.  The payload is the html in UTF-8, empty when null.  Of
    pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest id is stored; the others refer to it.  Smaller payloads
    are all stored.  ``written`` is the records' date.  Rows without an id
    are left out, as a record needs one; repeated rows of one id give a
    record each.  Returns ``path`` and ``records``
    of each archive, already written: one archive per task that succeeded,
    so what a lost or repeated task left behind is not listed.
    """
    body = F.coalesce("html", F.lit(""))
    named = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), body.alias("html"), F.sha2(body, 256).alias("body")
    )
    firsts = named.groupBy("body").agg(F.min("page_id").alias("first"), F.count("*").alias("held"))
    firsts = saved(firsts.where("held > 1").drop("held"), "first-pages")
    other = (F.col("first") != F.col("page_id")) & (F.octet_length("html") >= smallest_revisit)
    rows = named.join(firsts, "body", "left").select("page_id", "url", "html", F.when(other, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, refers_to = (column[row].as_py() for column in batch.columns)
                if out is None:
                    files, place = fs.FileSystem.from_uri(arrow_url(folder))
                    files.create_dir(place, recursive=True)
                    out = files.open_output_stream(f"{place}/{path.rpartition('/')[2]}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(record(page_id, url, html.encode(), refers_to, written)) + packer.flush())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    return saved(rows.mapInArrow(write, WRITTEN), "archives")


class _Bytes:
    """A file's bytes by position, read in pieces and forgotten behind the reader."""

    def __init__(self, file) -> None:
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""

    def at(self, position: int) -> bytes:
        """Bytes from ``position`` on, at least a few unless the file ends."""
        if not self.start <= position <= self.start + len(self.held) - len(GZIP_START):
            self.start = position
            self.held = self.file.read_at(min(READ_BYTES, self.size - position), position) if position < self.size else b""
        return self.held[position - self.start :]


def _member(data: _Bytes, start: int) -> tuple[bytes, int] | None:
    """Content and end of the record that starts at ``start``, or None if none does."""
    unpack, content, position = zlib.decompressobj(31), [], start
    while not unpack.eof:
        piece = data.at(position)
        if not piece:
            return None
        try:
            content.append(unpack.decompress(piece))
        except zlib.error:
            return None
        position += len(piece) - len(unpack.unused_data)
        if len(content) < 3 and not (got := b"".join(content))[:5] == b"WARC/"[: len(got)]:
            return None
    whole = b"".join(content)
    return (whole, position) if whole.startswith(b"WARC/") else None


def records_in(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and content of every record that starts in ``[start, end)``."""
    data, position = _Bytes(file), start
    while position < end:
        piece = data.at(position)
        if not piece:
            return
        found = piece.find(GZIP_START)
        if found < 0:
            position += max(1, len(piece) - len(GZIP_START) + 1)
            continue
        position += found
        if position >= end:
            return
        member = _member(data, position)
        if member is None:
            position += 1
            continue
        yield position, member[0]
        position = member[1]


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives whose URLs are in the column ``path``.

    Returns one row per record: ``path``, ``start`` (its first byte),
    ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` (both of the full payload, also
    for a revisit) and ``payload`` (null for a revisit).  Bytes between
    records that belong to none are skipped.  No archives give no rows.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            lengths = []
            for path in paths:
                files, place = fs.FileSystem.from_uri(arrow_url(path))
                lengths.append(files.get_file_info(place).size)
            yield pa.RecordBatch.from_pydict({"path": paths, "length": pa.array(lengths, pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(
            [("path", pa.string()), ("start", pa.int64())]
            + [(name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path, start in zip(*(batch.column(name).to_pylist() for name in ("path", "from")), strict=True):
                files, place = fs.FileSystem.from_uri(arrow_url(path))
                rows, held = [], 0
                with files.open_input_file(place) as file:
                    for at, content in records_in(file, start, start + split_bytes):
                        rows.append({"path": path, "start": at} | parse(content))
                        held += len(content)
                        if held >= SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    listed = saved(archives.select("path").where("path is not null").distinct().mapInArrow(sizes, "path string, length long"), "sizes")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    ranges = listed.where("length > 0").select("path", F.explode(starts).alias("from"))
    count = ranges.count()
    # The rows are short whatever they make a task read, so the number of tasks is set here.
    tasks = min(count, max(4 * archives.sparkSession.sparkContext.defaultParallelism, count // RANGES_PER_TASK))
    return ranges.repartition(max(1, tasks)).mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, written: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write the pages to new archives, read these back, and describe each page's record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the id of the page that holds the
    payload, for revisits).
    """
    folder = qualified(pages.sparkSession, new_folder(pages.sparkSession, "archives"))
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(write_archives(pages, folder, written)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
