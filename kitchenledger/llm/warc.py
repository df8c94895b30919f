"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

Archives are written by Spark's text writer, one record per row. Each record is
a gzip member of its own, so damage to one leaves the others readable.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.batches import slices

LINE_END = "\r\n"
RECORD_END = LINE_END * 2
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORDS = ("file string, start long, end long, record_type string, record_id string, target_uri string, "
           "payload_digest string, payload_bytes long, refers_to string, payload binary")


def base32_sha1(content: Column) -> Column:
    """The SHA-1 digest of some bytes in upper-case base 32."""
    digits = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add the payload's digest, its size and ``refers_to``, the smallest page id with an equal payload.

    ``refers_to`` is null for that page itself and for payloads under
    ``least_bytes``. Only ids and digests are compared; the payloads stay put
    until the one shuffle by page.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.withColumns({"payload_digest": base32_sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    ids = digested.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    firsts = ids.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    copies = (ids.join(firsts.where("n > 1"), "payload_digest")
              .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
              .groupBy(F.col("page_id").alias("copy_id"), F.col("payload_digest").alias("copy_digest"))
              .agg(F.min("refers_to").alias("refers_to")))
    return digested.drop("refers_to").join(copies, F.col("page_id").eqNullSafe(F.col("copy_id")) & (
        F.col("payload_digest") == F.col("copy_digest")), "left").drop("copy_id", "copy_digest")


def record_text(page: Column, is_copy: Column) -> Column:
    """One WARC record without its end mark: a response, or a revisit that names the page with the payload."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(RECORD_END))
    block = F.when(is_copy, http).otherwise(F.concat(http, F.coalesce(F.col("html"), F.lit(""))))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE_END))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("about:blank")), r"[\x00-\x20]", "%20")
    return F.concat(
        F.lit(f"WARC/1.0{LINE_END}"),
        line("WARC-Type", F.when(is_copy, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        line("WARC-Target-URI", uri),
        F.when(is_copy, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", F.concat(
            F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(block.cast("binary")))),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE_END), block)


def gzip_members(records: DataFrame) -> DataFrame:
    """Each record with its end mark as one gzip member, without the member's last byte, which is zero.

    A member ends with the high byte of its content's size. Where that is not
    zero, from 16 MB on, an empty member follows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "value"):
                members = [gzip.compress(record.as_py() + RECORD_END.encode(), 6, mtime=0) for record in part.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(
                    [(m if m[-1] == 0 else m + EMPTY_MEMBER)[:-1] for m in members], pa.binary())], ["value"])

    return records.select(F.col("value").cast("binary")).mapInArrow(run, "value binary").select(F.col("value").cast("string"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 2000,
                   compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to WARC files in the folder ``path``.

    A null html is an empty payload. Equal payloads are stored once, with the
    smallest page id; rows that repeat that id are stored in full as well.
    ``compression`` is gzip, one member per record, or none. File names end in
    .txt either way; readers tell the two apart by the first bytes.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(f"compression must be gzip or none, not {compression}")
    records = with_originals(pages, least_bytes)
    texts = records.select(record_text(F.col("page_id"), F.col("refers_to").isNotNull()).alias("value"))
    # The line separator completes each row: a record by its end mark, a gzip member by its last byte.
    rows, end = (gzip_members(texts), "\0") if compression == "gzip" else (texts, RECORD_END)
    (rows.write.option("lineSep", end).option("maxRecordsPerFile", records_per_file)
     .option("compression", "none").text(path))


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """The headers, block and end of a record that passes all checks, else None."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        return None
    headers = {}
    for line in data[at:head_end].decode("utf-8", "replace").split(LINE_END)[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            return None
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit() and len(size) < 19) or "warc-type" not in headers:
        return None
    start = head_end + 4
    stop = start + int(size)
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None
    block = data[start:stop]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
        return None
    return headers, block, stop + 4


def inflate(data: bytes, at: int, step: int = 1 << 14) -> tuple[bytes, int]:
    """The content and end of the gzip member that starts here; of a damaged one, what comes before the damage."""
    member, parts = zlib.decompressobj(31), []
    for start in range(at, len(data), step):
        try:
            parts.append(member.decompress(data[start:start + step]))
        except zlib.error:
            break
        if member.eof:
            return b"".join(parts), min(start + step, len(data)) - len(member.unused_data)
    else:
        return b"".join(parts), len(data)
    # The failed step gave nothing: read up to it again, then byte by byte up to the damage.
    member = zlib.decompressobj(31)
    parts = [member.decompress(data[at:start])]
    for place in range(start, len(data)):
        try:
            parts.append(member.decompress(data[place:place + 1]))
        except zlib.error:
            break
    return b"".join(parts), place


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Every intact record as (start, end, headers, block), and every gap between them with headers None.

    Records may be plain or in gzip members, whose positions then stand for what
    they hold. After a failed check the search goes on at the next version line
    or member, from the byte after the failure.
    """
    at, lost = 0, 0
    while at < len(data):
        if lost == at and data.startswith(EMPTY_MEMBER, at):
            at = lost = at + len(EMPTY_MEMBER)
            continue
        if data.startswith(GZIP, at):
            content, end = inflate(data, at)
            inner = [*salvage(content)]
            if any(headers is not None for _, _, headers, _ in inner):
                if lost < at:
                    yield lost, at, None, b""
                for _, _, headers, block in inner:
                    yield at, end, headers, block
                at = lost = end
                continue
        elif record := parse_record(data, at):
            if lost < at:
                yield lost, at, None, b""
            yield at, record[2], record[0], record[1]
            at = lost = record[2]
            continue
        nexts = [i for i in (data.find(b"WARC/1.", at + 1), data.find(GZIP, at + 1)) if i >= 0]
        at = min(nexts, default=len(data))
    if lost < len(data):
        yield lost, len(data), None, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, and a row of type ``gap`` for each damaged stretch.

    Positions are bytes in the file. ``payload`` is what follows the HTTP
    headers, null for revisits and gaps and when ``payloads`` is false. A
    file is read by one task, so archives should stay under a gigabyte.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")

    def bare(value: str | None) -> str | None:
        return value.removeprefix("<urn:page:").removeprefix("<").removesuffix(">") if value else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for start, end, headers, block in salvage(content.as_py()):
                    if headers is None:
                        rows.append((name, start, end, "gap", *[None] * (6 if payloads else 5)))
                        continue
                    http, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    size = len(body)
                    if headers["warc-type"] == "revisit":
                        said = [x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                        size = int(said[0].split(b":")[1]) if said else None
                    digest = headers.get("warc-payload-digest")
                    row = (name, start, end, headers["warc-type"], bare(headers.get("warc-record-id")),
                           headers.get("warc-target-uri"), digest.removeprefix("sha1:") if digest else None, size,
                           bare(headers.get("warc-refers-to")))
                    rows.append((*row, None if headers["warc-type"] == "revisit" else body) if payloads else row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)] if rows
                    else [pa.array([], kind) for kind in KINDS[:9 + payloads]], NAMES[:9 + payloads])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path", "content").mapInArrow(run, schema)


NAMES = [column.split(" ")[0] for column in RECORDS.split(", ")]
KINDS = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[column.split(" ")[1]]
         for column in RECORDS.split(", ")]


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to a new folder of archives under ``folder``, read them back and list the records."""
    path = f"{folder.rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages.select("page_id", "url", "html"), path)
    records = read_archives(pages.sparkSession, path, payloads=False)
    return records.where("record_type != 'gap'").select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"))
