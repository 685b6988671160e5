"""Writes and reads Zstandard-compressed web archives with a shared dictionary."""

from __future__ import annotations

import hashlib
import posixpath
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanehouse.session import checkpointed, prepare, shared_dir

#: A skippable frame of this kind, first in the file, holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads from this size on are stored once.
REVISIT_BYTES = 100
#: The dictionary's size, and how much of an archive's first payloads it is trained on.
DICTIONARY_BYTES, DICTIONARY_SAMPLE = 32 << 10, 4 << 20
#: An archive ends after so many payload bytes.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _train(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of typical payload parts; none if there are too few payloads to learn from."""
    parts = [s[i:i + 4096] for s in samples for i in range(0, len(s), 4096)]
    if len(parts) < 16:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts)
    except zstandard.ZstdError:
        return None


def record_bytes(page_id: int, url: str | None, kind: str, refers_to: int | None, payload: bytes, digest: str) -> bytes:
    """One archive record. A revisit names the record it repeats and carries no payload of its own."""
    body = b"" if kind == "revisit" else payload
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.encode("unicode_escape").decode("ascii"))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(head).encode("ascii") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one decoded frame; raises if the record is not exactly as long as it says."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("ascii").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ValueError("not an archive record")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    size = int(headers["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('WARC-Record-ID')} is not as long as its header says")
    body = rest[:size]
    if headers["WARC-Type"] == "response" and f"sha256:{hashlib.sha256(body).hexdigest()}" != headers["WARC-Payload-Digest"]:
        raise ValueError(f"record {headers['WARC-Record-ID']} does not have its digest")
    return headers, body


def frames(stream) -> Iterator[bytes]:
    """Decoded frames of an archive, one at a time. The first frame may be a skippable one with the dictionary."""
    start = stream.read(8)
    dictionary, waiting = None, start
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_MAGIC:
        raw, waiting = stream.read(struct.unpack("<I", start[4:])[0]), b""
        if raw[:4] == b"\x28\xb5\x2f\xfd":
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary = zstandard.ZstdCompressionDict(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while waiting or (waiting := stream.read(READ_BYTES)):
        one, parts = decoder.decompressobj(), []
        while True:
            parts.append(one.decompress(waiting))
            if one.eof:
                waiting = one.unused_data
                break
            if not (waiting := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, record_type, refers_to, payload, payload_digest`` rows as archives in ``folder``.

    Returns ``archive, records``, one row per file. Every attempt of a task writes files of its own
    name, and only those of the attempt that succeeded are returned, so a lost executor does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        names, counts, out, size, encoder = [], [], None, 0, None
        waiting: list[tuple] = []

        def flush() -> None:
            nonlocal encoder
            if encoder is None:
                dictionary = _train([r[4] for r in waiting])
                if dictionary is not None:
                    raw = dictionary.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw)
                encoder = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            for r in waiting:
                out.write(encoder.compress(record_bytes(*r)))
            waiting.clear()

        held = 0
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "record_type", "refers_to", "payload", "payload_digest")]
            for row in zip(*columns):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.zst")
                    counts.append(0)
                    out, size, encoder = store.open_output_stream(posixpath.join(base, names[-1])), 0, None
                waiting.append(tuple(x.as_py() for x in row))
                counts[-1] += 1
                size, held = size + len(waiting[-1][4]), held + len(waiting[-1][4])
                if held >= DICTIONARY_SAMPLE:
                    flush()
                    held = 0
                if size >= ARCHIVE_BYTES:
                    flush()
                    out.close()
                    out, held = None, 0
        if out is not None:
            flush()
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], names=["archive", "records"])

    return records.mapInArrow(write, "archive string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives named in ``archive``; see ``RECORD_SCHEMA``. A revisit has an empty payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        page = lambda text: None if text is None else int(text.removeprefix("<urn:page:").removesuffix(">"))

        def made(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(posixpath.join(base, name)) as stream:
                    for data in frames(stream):
                        h, body = parse_record(data)
                        url = h.get("WARC-Target-URI")
                        rows.append((page(h["WARC-Record-ID"]), None if url is None else url.encode("ascii").decode("unicode_escape"),
                                     h["WARC-Type"], page(h.get("WARC-Refers-To")), int(h["X-Payload-Length"]),
                                     h["WARC-Payload-Digest"].removeprefix("sha256:"), body))
                        size += len(body)
                        if size > 8 << 20:
                            yield made(rows)
                            rows, size = [], 0
                if rows:
                    yield made(rows)

    return archives.select("archive").mapInArrow(read, RECORD_SCHEMA)


def archive_records(pages: DataFrame) -> DataFrame:
    """What to archive of ``page_id, url, html``: each large payload once, its repeats as revisits.

    The payload is the html in UTF-8, empty for a null. Of equal payloads of at least ``REVISIT_BYTES``
    the one with the least page_id is the response. The least page of a payload is a combined
    aggregate of digests, joined back, so a payload with very many copies is split over tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    repeated = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first_id").isNotNull() & (F.col("page_id") != F.col("first_id"))
    return (rows.join(repeated, "payload_digest", "left")
            .select("page_id", "url", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("first_id")).alias("refers_to"), "payload", "payload_digest"))


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in the shared folder, then list the records read back from the files."""
    prepare(spark)
    folder = shared_dir(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder}"
    written = write_archives(archive_records(spark.read.parquet(f"{root}/pages.parquet")), folder)
    files = checkpointed(spark, written, "archive-list")
    return read_archives(files.repartition(max(1, files.count()), "archive"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
