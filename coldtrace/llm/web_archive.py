"""Web pages as WARC archives, compressed record by record with a shared Zstandard dictionary.

Pages are small and alike, so records compress poorly one at a time and well with
a dictionary. Each task writes one archive: the dictionary is built from records
of the archive and stands in a skippable frame at its start, each record follows
as a frame of its own, and any record can be read without those before it. A page
whose payload another page has too becomes a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import quoted

DICTIONARY_FRAME = 0x184D2A5D  # a skippable frame that holds a dictionary
DICTIONARY_BYTES = 112 << 10
SAMPLE_BYTES = 8 << 20  # records held back at the start of an archive to build its dictionary from
BATCH_BYTES = 8 << 20
PAGE = "urn:page:"  # record ids are this and the page's id
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """A whole WARC record; a revisit keeps the HTTP header, which tells the payload's length, and not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:  # line breaks would end the field
        fields.insert(2, ("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    fields = {}
    while (line := stream.readline()).strip(b"\r\n"):
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        fields[name] = value
    return fields


def decode_records(stream: io.BufferedReader) -> Iterator[tuple]:
    """The records of an uncompressed archive, as rows of ``RECORDS``; digests are taken anew where there is a payload."""
    page = lambda value: int(number) if (number := value.strip("<>").removeprefix(PAGE)) else None
    while stream.readline():  # WARC/1.1
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(4)
        block.readline()  # HTTP/1.1 200 OK
        http = _fields(block)
        revisit = fields["WARC-Type"] == "revisit"
        payload = None if revisit else block.read()
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
        url = fields.get("WARC-Target-URI")
        yield (page(fields["WARC-Record-ID"]), url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
               fields["WARC-Type"], page(fields["WARC-Refers-To"]) if revisit else None, digest,
               int(http["Content-Length"]) if revisit else len(payload), payload)


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like the samples; None where they are too few or too short to build one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def write_archive(records: Iterator[bytes], out) -> int:
    """Write one archive to a binary file and return its number of records."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _dictionary(held)
    if dictionary:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=6, dict_data=dictionary)
    written = 0
    for part in (held, records):
        for record in part:
            out.write(compressor.compress(record))
            written += 1
    return written


def read_archive(file) -> Iterator[tuple]:
    """The records of a compressed archive, read from a binary file one after the other."""
    stream = io.BufferedReader(file, 1 << 16)
    dictionary = None
    magic = stream.peek(8)[:8]
    if len(magic) == 8 and struct.unpack("<II", magic)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(8 + struct.unpack("<II", magic)[1])[8:])
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True) as content:
        yield from decode_records(io.BufferedReader(content, 1 << 16))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def with_originals(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Pages as ``page_id``, ``url``, ``payload`` (null: empty) and ``original``, the largest id with an equal payload.

    ``original`` is the page's own id where the payload has fewer than ``least_bytes`` bytes.
    """
    rows = pages.select(F.col(quoted(page_id)).cast("long").alias("page_id"), F.col(quoted(url)).alias("url"),
                        F.coalesce(F.col(quoted(payload)), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("key", F.sha1("payload"))
    last = rows.where(F.octet_length("payload") >= least_bytes).groupBy("key").agg(F.max("page_id").alias("last"))
    return rows.join(last, "key", "left").select("page_id", "url", "payload", F.coalesce("last", "page_id").alias("original"))


def write_archives(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write all pages to WARC archives in a new shared folder; returns its list of archives (``path``, ``records``).

    Of the pages with equal payloads of at least ``least_bytes`` bytes, that with the
    largest id is a response and the others revisit it; repeated rows of that page are
    all responses. A page without an id revisits a page that has one, or else is a response.
    A null payload is an empty one. A task that is repeated writes a new file, and only
    the files of finished tasks are on the list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        encoded = (encode_record(i, u, p, original, original != i, date) for i, u, p, original in rows)
        first = next(encoded, None)
        if first is None:
            return
        store, place = _store(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        store.create_dir(place, recursive=True)
        # The records are compressed here already; the name's ending would make Arrow do so again.
        with store.open_output_stream(f"{place}/{name}", compression=None) as out:
            written = write_archive((r for part in ([first], encoded) for r in part), out)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [written]})

    listed = with_originals(pages, page_id=page_id, url=url, payload=payload, least_bytes=least_bytes).mapInArrow(write, "path string, records long")
    listed.write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/archives.parquet")


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """All records of the listed archives (column ``path``), with the columns ``RECORDS``.

    The payload of a revisit is null, and without ``payloads`` every payload is; digests and
    lengths are those of the full payload in any case.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, place = _store(path)
            rows, size = [], 0
            with store.open_input_stream(place, compression=None) as file:
                for row in read_archive(file):
                    rows.append(row if payloads else (*row[:-1], None))
                    size += 200 + len(rows[-1][-1] or b"")
                    if size >= BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
