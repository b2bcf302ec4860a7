"""Web archives (WARC) compressed with Zstandard: one frame per record and a dictionary in front.

An archive begins with a skippable frame that holds the dictionary for all later frames, so each record can be decoded on its own. Pages with the
same payload are stored once: the others are revisit records that name it.
"""

from __future__ import annotations

import datetime as dt
import re
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from terrace.llm.files import folder_uri, open_location
from terrace.llm.text import stored
from terrace.session import run_dir

#: First bytes of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: First bytes of a Zstandard frame; a dictionary that begins with them is itself compressed.
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Size of a dictionary, and how much of an archive's first payloads it is trained on.
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 4 << 20
#: Payloads below this are stored again rather than referred to.
REVISIT_BYTES = 100
#: A payload with more than this share of all pages counts as frequent, so there are at most as many frequent ones as its inverse.
FREQUENT_SHARE = 0.001
#: Bytes given to the decoder at once.
READ_BYTES = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, when: str) -> bytes:
    """One WARC record: a whole response, or the headers alone if the payload is that of ``refers_to``."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {when}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">") if urn else ""
    return int(number) if number else None


def parse(raw: bytes) -> dict:
    """Fields of one record; raises ValueError if its headers, lengths or digest don't fit its content."""
    head, split, rest = raw.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not split or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"record without {sorted(missing)}")
    size, kind = int(fields["content-length"]), fields["warc-type"]
    if len(rest) != size + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"record {fields['warc-record-id']} holds {len(rest) - 4} bytes, not {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length, digest = int(_headers(http)[1]["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != length or sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of record {fields['warc-record-id']} differs from its length or digest")
    if kind == "revisit" and (payload or "warc-refers-to" not in fields):
        raise ValueError(f"revisit record {fields['warc-record-id']} has a payload or names no other record")
    return {
        "page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": length, "payload_digest": digest,
        "record_type": kind, "refers_to": _page(fields.get("warc-refers-to")), "payload": payload if kind == "response" else None,
    }


class ArchiveWriter:
    """Writes records to one archive; the first of them train its dictionary."""

    def __init__(self, sink):
        self.sink, self.waiting, self.held, self.compressor = sink, [], 0, None

    def add(self, raw: bytes) -> None:
        if self.compressor:
            self.sink.write(self.compressor.compress(raw))
            return
        self.waiting.append(raw)
        self.held += len(raw)
        if self.held >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        import zstandard as zstd

        try:
            trained = zstd.train_dictionary(DICTIONARY_BYTES, [r[: DICTIONARY_BYTES] for r in self.waiting])
        except zstd.ZstdError:  # too few or too uniform records: their own beginning serves as the dictionary
            trained = zstd.ZstdCompressionDict(b"".join(self.waiting)[:DICTIONARY_BYTES], dict_type=zstd.DICT_TYPE_RAWCONTENT)
        content = trained.as_bytes()
        self.sink.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstd.ZstdCompressor(dict_data=trained)
        for raw in self.waiting:
            self.sink.write(self.compressor.compress(raw))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.sink.close()


def read_records(source) -> Iterator[bytes]:
    """Records of an open archive, one after another; raises ValueError if it lacks its dictionary or ends within a record."""
    import zstandard as zstd

    start = source.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    if magic != DICTIONARY_FRAME:
        raise ValueError("archive does not begin with a dictionary frame")
    content = source.read(size)
    if len(content) != size:
        raise ValueError("archive ends within its dictionary")
    if content.startswith(ZSTD_FRAME):
        content = zstd.ZstdDecompressor().decompressobj().decompress(content)
    decoder = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content))
    frame, parts = None, []
    while data := source.read(READ_BYTES):
        while data:
            frame = frame or decoder.decompressobj()
            parts.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(parts)
                data, frame, parts = frame.unused_data, None, []
    if frame:
        raise ValueError("archive ends within a record")


def first_copies(pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` (page_id, payload, digest, ...) with ``first``: the smallest page_id with the same payload, null if there is no other.

    Payloads with many copies are looked up in a broadcast table of bounded size, so their pages stay where they are spread.
    """
    pages_of = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copied = stored(pages_of.filter("copies > 1").withColumnRenamed("digest", "of"), folder)
    often = F.col("copies") > FREQUENT_SHARE * pages.count()
    frequent, rare = copied.filter(often).select("of", F.col("first").alias("frequent")), copied.filter(~often).select("of", "first")
    found = pages.join(F.broadcast(frequent), F.col("digest") == F.col("of"), "left").drop("of")
    spread = F.when(F.col("frequent").isNull(), F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id").cast("string")))
    found = found.withColumn("rare", spread).join(rare, F.col("rare") == F.col("of"), "left")
    return found.withColumn("first", F.coalesce("frequent", "first")).drop("of", "frequent", "rare")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", when: dt.datetime | None = None) -> DataFrame:
    """Write a record per page and return the archives (path, records, bytes).

    Null payloads count as empty. Of pages with equal payloads of at least 100 bytes that with the smallest key holds the
    payload and the others refer to it; rows that share the smallest key all hold it, and null keys come last. Control characters and
    blanks in a URL are percent-encoded. A task that runs again writes a new file, and only those of finished tasks are returned.
    """
    spark, date = pages.sparkSession, (when or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder_uri(spark, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, path, n = None, f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            if writer is None and len(batch):
                system, name = open_location(path)
                writer = ArchiveWriter(system.open_output_stream(name))
            ids, firsts = batch["page_id"].astype(object), batch["first"].astype(object)
            for i, u, payload, digest, first in zip(ids, batch["url"], batch["payload"], batch["digest"], firsts):
                i, first = (None if pd.isna(v) else int(v) for v in (i, first))
                again = first is not None and first != i and len(payload) >= REVISIT_BYTES
                writer.add(record(i, u, bytes(payload), digest, first if again else None, date))
                n += 1
        if writer:
            writer.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first_copies(rows, f"{folder}/copies").mapInPandas(write, "path string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of archives (path): page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    Every record's headers, lengths and digest are checked; a faulty archive stops the job. A revisit's payload is null.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    columns = [c.split()[0] for c in schema.split(", ")] + ["payload"] * with_payload

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, name = open_location(path)
            held, size = [], 0
            with system.open_input_stream(name) as source:
                for raw in read_records(source):
                    held.append(parse(raw))
                    size += len(raw) if with_payload else 256
                    if size > SAMPLE_BYTES:
                        yield _frame(held, columns)
                        held, size = [], 0
            yield _frame(held, columns)

    spread = files.select("path").repartition(max(1, files.count()))  # a task per archive, whatever their size in this table
    return spread.mapInPandas(read, schema + ", payload binary" * with_payload)


def _frame(records: list[dict], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(records, columns=columns)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives and return what these hold of each, payloads left out."""
    return read_archives(write_archives(pages, folder or run_dir(pages.sparkSession, "archives")), with_payload=False)
