"""Web archives: writing pages as WARC records and reading them in sequence.

Every record is a gzip member of its own. A page whose content equals that of
an earlier one is stored as a revisit, which names the first page and carries
no content. The reader inflates an archive piece by piece, frames each record
by its content length and checks its digest.

Archives are written by the tasks themselves into shared storage. Only files
that a finished task has reported count, so repeated tasks leave no doubles.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle
from shoplens.runtime import run_folder

#: Smaller contents are stored again rather than referred to.
REVISIT_BYTES = 100
CHUNK = 1 << 18
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_TYPE = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _record_id(name: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{name}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    block = HTTP + (b"" if refers_to is not None else payload)
    digest = hashlib.sha256(payload).hexdigest()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(f"{url} {digest}" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Payload-Length": len(payload),
    }
    if page_id is not None:
        head["Page-ID"] = page_id
    if refers_to is not None:
        head |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(lines.encode() + block + b"\r\n\r\n") + member.flush()


def _members(file: BinaryIO) -> Iterator[Iterator[bytes]]:
    """Each gzip member of ``file`` as an iterator over its inflated pieces."""
    rest = file.read(CHUNK)
    while rest:
        inflate = zlib.decompressobj(31)

        def pieces(inflate=inflate):
            nonlocal rest
            while not inflate.eof:
                if not rest:
                    raise ValueError("the archive ends inside a record")
                yield inflate.decompress(rest, CHUNK)
                rest = inflate.unconsumed_tail or (inflate.unused_data if inflate.eof else file.read(CHUNK))
            if not rest:
                rest = file.read(CHUNK)

        yield pieces()


def read_records(file: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """Yield the records of an archive one after another.

    Raises ValueError if a record is cut off, longer than it says, or does
    not match its digest.
    """
    for pieces in _members(file):
        data = b""
        for piece in pieces:
            data += piece
            if b"\r\n\r\n" in data:
                break
        head, _, data = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left, payload, digest, size, in_payload = int(fields["Content-Length"]), [], hashlib.sha256(), 0, False
        opening = b""
        while True:
            block, data = data[:left], data[left:]
            left -= len(block)
            if not in_payload:
                opening += block
                if b"\r\n\r\n" in opening:
                    in_payload, block = True, opening.partition(b"\r\n\r\n")[2]
                else:
                    block = b""
            digest.update(block)
            size += len(block)
            if with_payload:
                payload.append(block)
            if left == 0:
                break
            data = next(pieces, None)
            if data is None:
                raise ValueError(f"record {fields['WARC-Record-ID']} is shorter than its content length")
        if data + b"".join(pieces) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is longer than its content length")
        stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (digest.hexdigest() != stated or size != int(fields["Payload-Length"])):
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        yield {
            "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": int(fields["Refers-To-Page-ID"]) if revisit else None,
            "payload_bytes": int(fields["Payload-Length"]),
            "payload_digest": stated,
            "payload": b"".join(payload) if with_payload and not revisit else None,
        }


def write_archives(
    pages: DataFrame, folder: str | None = None, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write every page as a record, and return the archives (``path``,
    ``n_records``).

    Of pages with equal content of at least ``REVISIT_BYTES`` bytes, that with
    the smallest id is a response and the others revisit it. Null content
    counts as empty. Every row gets a record, repeated rows too; pages without
    an id are always responses. Other columns are ignored. Without ``folder``,
    a new one is made in the shared checkpoint folder.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= REVISIT_BYTES, F.unhex(F.sha2("html", 256))))
    digests = settle(rows.where("page_id is not null and digest is not null").select("page_id", "digest"))
    firsts = settle(
        digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisits = digests.join(firsts, "digest").where("page_id <> refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, place = FileSystem.from_uri(folder)
        path, n, file = f"{place}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, content, refers_to = (column[i].as_py() for column in batch.columns)
                if file is None:
                    storage.create_dir(place)
                    file = storage.open_output_stream(path, compression=None)
                file.write(_record(page_id, url, content.encode(), refers_to, date))
                n += 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "n_records": [n]})

    written = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return settle(written.mapInArrow(run, "path string, n_records long"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of all archives named in the column ``path``.

    A revisit has no ``payload``; its size and digest are those of the page it
    refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for path in batch.column("path").to_pylist():
                storage, place = FileSystem.from_uri(path)
                with storage.open_input_stream(place, compression=None) as file:
                    rows, size = [], 0
                    for record in read_records(file, with_payload):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if len(rows) == 1000 or size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(run, _RECORD_TYPE)
