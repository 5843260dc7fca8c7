"""Web pages as WARC archives that are read through an index.

Every record is its own gzip member, so a byte range is all it takes to read
one.  Writing fills an index with each record's place, URL and digest; reading
selects from the index first and then fetches neighbouring records together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfold.llm import files
from rainfold.operators.graph import RoundTables

INDEX = "file string, offset long, length long, record_id string, url string, digest string"
INDEX_ARROW = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                         ("record_id", pa.string()), ("url", pa.string()), ("digest", pa.string())])
RECORD = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit without payload where ``refers_to`` names the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{quote(record_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` but the URL."""
    def fields(lines: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    page = lambda urn: None if urn is None else unquote(urn.removeprefix("<urn:page:").removesuffix(">"))
    return {"record_id": page(warc["warc-record-id"]), "record_type": warc["warc-type"],
            "refers_to": page(warc.get("warc-refers-to")), "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": int(fields(http)["content-length"]), "payload": payload}


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to ``folder`` and the index of all records to its ``index``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is a response and the others are revisits of it.  Null
    html is an empty payload.  Pages repeated with that largest id are responses
    too, and so is a page without id when its group has no id at all.  Other
    columns are ignored.  A task that runs again writes new files; only those
    that the index names count.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    same = rows.where(F.octet_length("html") >= revisit_bytes).groupBy(F.sha1("html").alias("same")).agg(
        F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1 AND first_id IS NOT NULL").drop("n")
    same = RoundTables(pages.sparkSession).keep(same)  # Spark sees its real size when it picks the join
    marked = rows.join(same, F.sha1("html") == F.col("same"), "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("record_id"), "url", "html",
        F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, offset, index = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
        with files.create(path) as out:
            for batch in batches:
                for record_id, url, html, refers_to in zip(*batch.columns):
                    payload, url = html.as_py().encode("utf-8", "surrogatepass"), url.as_py()
                    record = gzip.compress(
                        format_record(record_id.as_py(), url, payload, refers_to.as_py(), date), 1, mtime=0)
                    out.write(record)
                    index.append({"file": path, "offset": offset, "length": len(record), "record_id": record_id.as_py(),
                                  "url": url, "digest": payload_digest(payload)})
                    offset += len(record)
        yield pa.RecordBatch.from_pylist(index, INDEX_ARROW)  # only once the file is complete

    marked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def coalesced(ranges: list[tuple[int, int]], gap: int = 1 << 16, most: int = 1 << 23) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that each group is worth one read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > gap or offset + length - group[0][0] > most):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_archives(spark: SparkSession, folder: str, selected: Column | None = None) -> DataFrame:
    """The records that ``selected``, a condition on the index, picks (default: all), with the columns of ``RECORD``.

    A record without page id has an empty ``record_id``.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    places = (index if selected is None else index.where(selected)).select("file", "offset", "length", "url")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload", pa.binary())])
        path = archive = None
        for row in (row for batch in batches for row in by_file(batch)):
            if row[0] != path:
                path, archive = row[0], files.map_file(row[0])
            urls = dict(zip(row[1], row[2]))
            for group in coalesced(row[1]):
                start = group[0][0]
                octets = archive.read_at(sum(group[-1]) - start, start)
                yield pa.RecordBatch.from_pylist(
                    [{**parse_record(gzip.decompress(octets[o - start:o - start + n])), "url": urls[o, n]}
                     for o, n in group], schema)

    return places.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, list[tuple[int, int]], list[str | None]]]:
    """The sorted index rows of a batch as one (file, ranges, urls) for each file."""
    for path, rows in groupby(batch.to_pylist(), key=lambda r: r["file"]):
        rows = [*rows]
        yield path, [(r["offset"], r["length"]) for r in rows], [r["url"] for r in rows]
