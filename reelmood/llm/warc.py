"""Write web pages to WARC archives and read archives back.

Each page becomes an HTTP response in chunks. Of pages with the same payload only
one is stored; the others are revisit records that refer to it. A long response
is cut into segments: the first record holds the start, continuation records the
rest. The reader groups those by the record they continue, puts them in order,
checks their total length and decodes the chunks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.session import run_dir
from reelmood.sources.tables import read_table

#: Bytes of a response in one record, of a chunk in a response, and of records in an archive file (at least one record).
SEGMENT, CHUNK, FILE = 16 << 10, 8 << 10, 32 << 20
#: Pages with the same payload meet in so many tasks.
SPREAD = 256
#: Records end so; Spark's text writer puts it after each file's only row.
END = b"\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{}\r\n\r\n"


def base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body. Raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than stated")
        parts.append(body[line + 2 : at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*fields.items(), ("Content-Length", len(block))] if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block


def page_records(page: dict, date: str, segment: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    name = lambda i: f"<urn:page:{'' if i is None else i}:{base32(page['sha1'])}>"
    payload = page["html"].encode()
    fields = {
        "WARC-Type": "revisit" if page["same_as"] is not None else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["same_as"] is not None:
        same = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(page["same_as"])}
        yield _record(fields | same, _HTTP.format(f"Content-Length: {len(payload)}").encode())
        return
    block = _HTTP.format("Transfer-Encoding: chunked").encode() + chunked(payload)
    if len(block) <= segment:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment])
    for at in range(segment, len(block), segment):
        number = at // segment + 1
        total = len(block) if at + segment >= len(block) else None
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name(page['page_id'])[:-1]}:{number}>", "WARC-Date": date}
        more |= {"WARC-Segment-Origin-ID": name(page["page_id"]), "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
        yield _record(more, block[at : at + segment])


def write_archives(pages: DataFrame, folder: str, least: int = 0, segment: int = SEGMENT) -> None:
    """Write pages (page_id, url, html) as WARC files, each compressed as a whole, to a new folder.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest page_id is the response. Null html is an empty payload; a null url has
    no target. Rows alike in page_id and payload are archived as often as they occur.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html")).withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)))
    large = rows.where(F.octet_length("html") >= least)
    salted = large.groupBy("sha1", "salt").agg(F.max("page_id").alias("last"))
    last = salted.groupBy("sha1").agg(F.max("last").alias("last"))
    kept = rows.join(salted.select("sha1", "salt").join(last, "sha1"), ["sha1", "salt"], "left")
    same_as = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("same_as")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        records, size = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                for record in page_records(batch.slice(at, 1).to_pylist()[0], date, segment):
                    if size + len(record) > FILE and records:
                        yield pa.record_batch({"file": [END.join(records)]})
                        records, size = [], 0
                    records.append(record)
                    size += len(record)
        if records:
            yield pa.record_batch({"file": [END.join(records)]})

    out = kept.select("page_id", "url", "html", "sha1", same_as).mapInArrow(files, "file binary")
    out.select(F.col("file").cast("string")).write.option("lineSep", END.decode()).option("maxRecordsPerFile", 1).option("compression", "gzip").text(folder)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields (names in lower case) and the block of each record in an archive file, which may be compressed."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = 0
    while at < len(data):
        head = data.index(END, at)
        version, *lines = data[at:head].decode().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
        at = head + len(END) + int(fields["content-length"])
        if not version.startswith("WARC/") or data[at : at + len(END)] != END:
            raise ValueError(f"no WARC record ends at byte {at}")
        yield fields, data[head + len(END) : at]
        at += len(END)


_SEGMENT = "id string, number int, total bigint, type string, uri string, digest string, refers_to string, block binary"
_READ = "id string, type string, uri string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, problem string"


def _arrow(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    names = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch({n: pa.array(c, kinds[k]) for (n, k), c in zip(names, columns, strict=True)})


def _segment(fields: dict[str, str], block: bytes) -> tuple:
    get = fields.get
    number, total = get("warc-segment-number"), get("warc-segment-total-length")
    origin = get("warc-segment-origin-id") or get("warc-record-id")
    named = (get("warc-type"), get("warc-target-uri"), get("warc-payload-digest"), get("warc-refers-to"))
    return origin, number and int(number), total and int(total), *named, block


def read_response(segments: list[dict]) -> tuple:
    """One row of ``read_archives`` from the segments of a record."""
    by_number = {s["number"] or 1: s for s in segments}
    first = by_number.get(1, segments[0])
    named = (first["id"], first["type"], first["uri"], first["refers_to"])
    stated = (first["digest"] or "").removeprefix("sha1:") or None
    fail = lambda problem: (*named, None, None, stated, problem)
    parts = [by_number[n] for n in sorted(by_number)]
    block = b"".join(s["block"] for s in parts)
    if sorted(by_number) != list(range(1, len(parts) + 1)):
        return fail("missing segment")
    if first["number"] and parts[-1]["total"] != len(block):
        return fail("wrong total length")
    head, _, body = block.partition(END)
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if first["type"] == "revisit":
        return (*named, None, int(headers.get(b"content-length", 0)), stated, None)
    try:
        payload = unchunked(body) if headers.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    except ValueError:
        return fail("broken chunks")
    digest = base32(hashlib.sha1(payload).hexdigest())
    return (*named, payload, len(payload), digest, "wrong digest" if stated not in (None, digest) else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The HTTP responses and revisits in a folder of WARC files, one row each.

    Columns: id, type, uri, refers_to, payload, payload_bytes, payload_digest and
    problem. Size and digest are those of the full payload, which a revisit does not
    hold. ``problem`` names what is wrong with a damaged record, which then has no
    payload; it is null for sound ones. A file is read by one task.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _SEGMENT.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                found = (_segment(*r) for r in parse_records(data.as_py()) if r[0]["warc-type"] in ("response", "revisit"))
                rows = [read_response([dict(zip(names, s, strict=True))]) for s in found if s[1] is None]
                yield _arrow(rows, _READ)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                yield _arrow([s for s in (_segment(*r) for r in parse_records(data.as_py())) if s[1] is not None], _SEGMENT)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                segments = batch["segments"][at].as_py()
                copies = max(1, sum(s["number"] == 1 for s in segments))
                yield _arrow([read_response(segments)] * copies, _READ)

    grouped = files.mapInArrow(parts, _SEGMENT).groupBy("id").agg(F.collect_list(F.struct("*")).alias("segments"))
    return files.mapInArrow(whole, _READ).union(grouped.select("segments").mapInArrow(joined, _READ))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and read them back: size, digest and kind of record of each, and the page that a revisit refers to."""
    folder = f"{run_dir(spark, 'archive')}/warc"
    write_archives(read_table(spark, tables, "pages"), folder)
    page = lambda c: F.try_element_at(F.split(c, "[:>]"), F.lit(3)).try_cast("bigint")
    records = read_archives(spark, folder)
    return records.select(page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "problem")
