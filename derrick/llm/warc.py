"""Web archives: writing pages as WARC records, normalising gzip archives for random access, reading records back.

Archives compressed as one gzip stream can only be read from the start. :func:`normalise_archives` inflates each such
file once, rewrites every record as a gzip member of its own and keeps an index of their offsets beside the archive.
Files are written by the tasks straight to the given folder, which every executor must reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from derrick.llm.common import materialised

CHUNK = 1 << 20
COMPRESSION_LEVEL = 4
RECORD_URN = "urn:page:"


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in base 32, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, for every other page with that payload.

    It is NULL for the page that holds the payload, and for all payloads under ``min_revisit_bytes`` bytes. Rows that
    share the smallest page_id all hold it. A page without an id refers to one with an id if there is one.
    Only digests and ids are grouped; a payload repeated very often is reduced to one row before it is joined back.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_digest"))
    copies = (
        keyed.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    return keyed.join(copies, "_digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def _uri(url: str | None) -> str:
    return "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record holding the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URN}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {_uri(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{RECORD_URN}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as archives of one gzip stream each, one file per task.

    Returns the files written (path, n_records). A task that is run again writes a new file, and only the files of
    finished tasks are listed, so a lost executor leaves no half archive in the list.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/raw-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        n, out = 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store, local = _store(path)
                    store.create_dir(local.rpartition("/")[0], recursive=True)
                    raw = store.open_output_stream(local, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=COMPRESSION_LEVEL, mtime=0)
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                out.write(record_bytes(page_id, row.url, row.html.encode(), refers_to, date))
                n += 1
        if out is not None:
            out.close()
            raw.close()
            yield pd.DataFrame({"path": [path], "n_records": [n]})

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]  # pandas would make floats of them
    written = pages.select(*ids, "url", "html").mapInPandas(write, "path string, n_records long")
    return materialised(written, "archives")


def split_records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of an inflated archive that arrives in blocks, each with its closing line ends."""
    held = bytearray()
    need = None
    for block in blocks:
        held += block
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(headers(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"the archive ends inside a record, after {len(held)} bytes of it")


def headers(head: bytes) -> dict[str, str]:
    """The header lines of a WARC record by lower-case name."""
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflated(stream) -> Iterator[bytes]:
    """A gzip file's content in blocks, whether it has one member or many."""
    engine = zlib.decompressobj(31)
    while block := stream.read(CHUNK):
        while block:
            yield engine.decompress(block, CHUNK)
            while engine.unconsumed_tail:
                yield engine.decompress(engine.unconsumed_tail, CHUNK)
            block = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(31)
    yield engine.flush()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``archives`` (path) with one gzip member per record, and index them.

    Each file is inflated once as a stream, so memory holds one record at a time. Beside every archive written to
    ``folder`` lies an index file of the same name plus ``.idx``: record id, offset and length per line, separated by
    tabs. Returns the index (path, record_id, offset, length).
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["path"]:
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                store, local = _store(target)
                store.create_dir(local.rpartition("/")[0], recursive=True)
                origin, origin_path = _store(source)
                index, at = [], 0
                with (
                    origin.open_input_stream(origin_path, compression=None) as stream,
                    store.open_output_stream(local, compression=None) as out,
                ):
                    for record in split_records(inflated(stream)):
                        member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
                        out.write(member)
                        name = headers(record[: record.find(b"\r\n\r\n")])["warc-record-id"].strip("<>")
                        index.append((target, name, at, len(member)))
                        at += len(member)
                with store.open_output_stream(f"{local}.idx", compression=None) as out:
                    out.write("".join(f"{name}\t{offset}\t{n}\n" for _, name, offset, n in index).encode())
                yield pd.DataFrame(index, columns=["path", "record_id", "offset", "length"])

    files = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")
    return materialised(
        files.mapInPandas(rewrite, "path string, record_id string, offset long, length long"), "archive-index"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (path, offset, length) names, each by its offset alone.

    Columns: page_id, url, record_type, payload_digest, refers_to, payload (NULL for revisits). A response whose
    payload does not match its digest raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, stream = None, None
        for batch in batches:
            rows = []
            for path, offset, length in batch[["path", "offset", "length"]].itertuples(index=False):
                if path != name:
                    store, local = _store(path)
                    name, stream = path, store.open_input_file(local)
                record = gzip.decompress(stream.read_at(length, offset))
                head, _, body = record[:-4].partition(b"\r\n\r\n")
                of = headers(head)
                payload = body.partition(b"\r\n\r\n")[2] if of["warc-type"] == "response" else None
                digest = of["warc-payload-digest"].removeprefix("sha1:")
                if payload is not None and payload_digest(payload) != digest:
                    raise ValueError(f"damaged payload of {of['warc-record-id']} in {path}")
                ids = [of.get(k, "").strip("<>").removeprefix(RECORD_URN) or None for k in ("warc-record-id", "warc-refers-to")]
                rows.append((ids[0], of["warc-target-uri"], of["warc-type"], digest, ids[1], payload))
            yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"])

    found = index.select("path", "offset", "length").mapInPandas(
        read,
        "page_id string, url string, record_type string, payload_digest string, refers_to string, payload binary",
    )
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and describe every record as read back.

    Columns: page_id, payload_bytes, payload_digest, record_type (response or revisit), refers_to. Pages with the same
    payload are stored once, see :func:`mark_revisits`; the size of a revisit's payload comes from the record it names.
    """
    raw = write_archives(mark_revisits(pages, min_revisit_bytes), f"{folder}/raw")
    records = read_records(normalise_archives(raw, f"{folder}/records")).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
    records = materialised(records, "archive-records")
    held = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("_held"))
    revisits = records.where("record_type = 'revisit'").join(held, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = revisits.withColumn("payload_bytes", F.col("_held")).select(*columns)
    return records.where("record_type = 'response'").select(*columns).unionAll(revisits)
