"""Web pages as WARC archives: one gzip member per record, written and read back by Spark.

Archives are written through Spark's text writer, so they go to any store that Spark writes to and
a lost task leaves no half file behind. The writer ends each row with a separator; a gzip member
ends with its length modulo 2**32, whose last byte is zero for any record under 16 MiB, so that
byte is left to the separator. A larger record is followed by an empty member, which readers pass.
The files are ordinary ``.warc.gz`` content whatever their suffix.

Reading is sequential: a member is inflated piece by piece, its header gives the length of its
content, and the payload must match the digest that the header states.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.exact_dedup import best_of_equal
from ledgerscope.llm.stored import numbered, stored

_PIECE = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record, gzipped on its own. ``first`` is the page that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = payload_digest(payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.translate({10: "%0A", 13: "%0D"}))
    if revisit:
        head += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{'' if first is None else first}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


_EMPTY_MEMBER = (lambda p: p.compress(b"") + p.flush())(zlib.compressobj(6, zlib.DEFLATED, 31))


def _records(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    record = warc_record(row["id"], row["url"], row["payload"], row["first"], row["revisit"], date)
                    if record[-1]:
                        record += _EMPTY_MEMBER
                    out.append(record[:-1])
                yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    return run


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write every row of ``pages`` (a stored table) as a WARC record into new archives in ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the largest id is
    stored in full and the others as revisits of it; smaller payloads are always stored in full.
    A null html is an empty payload, a null url leaves its header out, a null id comes last in the
    order. Of rows that also share the id, the first is stored in full.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = numbered(pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload")))
    digests = stored(
        rows.select(
            "row_no",
            F.shiftright("row_no", 33).cast("int").alias("run"),
            "id",
            F.sha1("payload").alias("digest"),
            F.octet_length("payload").alias("n_bytes"),
            F.xxhash64("payload").alias("second_hash"),
        )
    )
    order = F.struct(F.col("id").isNull().alias("last"), (-F.col("id")).alias("down"), F.col("row_no").alias("row_no"))
    choices = best_of_equal(digests, order).select(
        F.col("row_no").alias("_row"),
        (-F.col("best.down")).alias("first"),
        ((F.col("best.row_no") != F.col("row_no")) & (F.col("n_bytes") >= min_bytes)).alias("revisit"),
    )
    chosen = rows.join(choices, F.col("row_no") == F.col("_row")).select("id", "url", "payload", "first", "revisit")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = chosen.mapInArrow(_records(date), "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.text(folder, compression="none", lineSep="\0")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and HTTP payload of each record of an archive, in order.

    Raises ``ValueError`` when a record is cut short, longer than its header says, or differs from
    its payload digest.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        member, content = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            content += member.decompress(view[at : at + _PIECE])
            at += min(_PIECE, len(view) - at)
        at -= len(member.unused_data)
        if not content:
            continue
        split = content.index(b"\r\n\r\n")
        lines = content[:split].decode().split("\r\n")
        head = dict(line.split(": ", 1) for line in lines[1:])
        block = content[split + 4 : split + 4 + int(head["Content-Length"])]
        if content[split + 4 + int(head["Content-Length"]) :] != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} doesn't have the length that it states")
        http, payload = bytes(block).split(b"\r\n\r\n", 1)
        if head["WARC-Type"] == "response" and head["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise ValueError(f"record {head['WARC-Record-ID']} differs from its digest")
        head["HTTP-Length"] = http.rpartition(b"Content-Length: ")[2].decode()
        yield head, payload


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def _read(with_payload: bool):
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                out = []
                for head, payload in read_records(archive.as_py()):
                    full = head["WARC-Type"] == "response"
                    out.append(
                        (
                            _page_number(head["WARC-Record-ID"]),
                            head.get("WARC-Target-URI"),
                            int(head["HTTP-Length"]),
                            head["WARC-Payload-Digest"].removeprefix("sha1:"),
                            head["WARC-Type"],
                            _page_number(head.get("WARC-Refers-To")),
                            payload if with_payload and full else None,
                        )
                    )
                    if len(out) == 1000:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                        out = []
                if out:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, one row each.

    Columns: ``id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits), ``record_type``, ``refers_to`` and ``payload`` (null for revisits, or when not asked
    for). A folder without records gives an empty result. A damaged record is an error.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    kinds = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.mapInArrow(_read(with_payload), kinds)
