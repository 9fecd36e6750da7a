"""WARC archives: writing pages, and reading archives back to payloads.

Writing stores every page as an HTTP response with chunked transfer framing.
Blocks above ``SEGMENT_BYTES`` are cut into a first record and continuation
records. A payload that an earlier page already has is stored once; the others
refer to it with a revisit record.

Reading takes the records of all archives in any order. Records of one origin
are grouped, ordered by segment number and checked against the total length
that the last one states; the HTTP body is then decoded.

Archives are written with Spark's text writer (every record ends with a line
break, which the format asks for), compressed with gzip, and read as binary
files, so they can lie in any store that Spark reaches. Plain archives can be
read as well. ``RECORDS_PER_FILE`` bounds an archive's size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunekiln.llm.tables import read, save
from tunekiln.session import work_dir

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
RECORDS_PER_FILE = 500
END = b"\r\n"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")
RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("digest", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("segment", T.IntegerType()), T.StructField("total", T.LongType()),
    T.StructField("block", T.BinaryType())])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def cut(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of about ``size`` bytes that never split a UTF-8 character."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in cut(payload, size)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Decode chunked transfer framing; raises ValueError if it is broken."""
    parts, at = [], 0
    while True:
        line = body.index(END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2:at] != END:
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2:at - 2])


def record(headers: dict[str, object], block: bytes) -> str:
    """One record without its last line break, which the text writer adds."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n{block.decode()}\r\n"


def page_records(record_id: str, uri: str, digest: str, payload: bytes, refers_to: str | None,
                 segment_bytes: int) -> Iterator[str]:
    """A page's revisit record, or its response and continuation records."""
    head = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": "2026-01-01T00:00:00Z",
            "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", **head, "WARC-Refers-To": f"<{refers_to}>"}, b"")
        return
    block = HTTP_HEAD + chunked(payload)
    parts = list(cut(block, segment_bytes))
    first = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
    yield record({"WARC-Type": "response", **head, **first}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if n == len(parts) else {}
        yield record({"WARC-Type": "continuation", **head, "WARC-Record-ID": f"<{record_id}:{n}>",
                      "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n, **last}, part)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   segment_bytes: int = SEGMENT_BYTES, id_col: str = "page_id",
                   uri_col: str = "url", text_col: str = "html") -> None:
    """Write one response or revisit record per row to new archives in
    ``path``; null text counts as empty.

    Of the rows with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response (null ids last, then any one); the
    others refer to it. Record ids read ``urn:page:<id>:<row number>``. Line
    breaks in a URI are written as spaces. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = save(pages.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("nth"),
        F.regexp_replace(F.coalesce(F.col(uri_col).cast("string"), F.lit("")), "[\r\n]+", " ").alias("uri"),
        text.alias("text"), F.sha1(F.encode(text, "utf-8")).alias("sha1")), "pages")
    rows = rows.withColumn("record_id", F.concat(
        F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), "nth"))
    shared = save(rows.where(F.octet_length("text") >= min_revisit_bytes).groupBy("sha1").agg(
        F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "nth", "record_id"))
        .alias("first")).where("n > 1").select("sha1", "first.record_id"), "shared-payloads")
    first = shared.select(F.col("sha1").alias("shared_sha1"), F.col("record_id").alias("first_id"))
    linked = (rows.join(first, (F.col("sha1") == F.col("shared_sha1"))
                        & (F.octet_length("text") >= min_revisit_bytes), "left")
              .withColumn("refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                out: list[str] = []
                for r in whole.slice(start, 200).to_pylist():
                    payload = r["text"].encode()
                    out += page_records(r["record_id"], r["uri"], payload_digest(payload), payload,
                                        r["refers_to"], segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    (linked.select("record_id", "uri", "text", "refers_to").mapInArrow(build, "value string")
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(data: bytes) -> Iterator[dict[str, object]]:
    """All records of an archive, plain or gzip, payloads still framed."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)

    def bare(value: str | None) -> str | None:
        return value.strip("<>") if value else None

    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(head["content-length"])
        segment, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield {"record_id": bare(head["warc-record-id"]), "type": head["warc-type"],
               "uri": head.get("warc-target-uri"),
               "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": bare(head.get("warc-refers-to")),
               "origin": bare(head.get("warc-segment-origin-id")),
               "segment": int(segment) if segment else None, "total": int(total) if total else None,
               "block": data[end + 4:end + 4 + size]}
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit record: ``record_id``, ``type``,
    ``uri``, ``digest``, ``refers_to``, ``payload`` (null for revisits) and
    ``problem``.

    ``problem`` names what is wrong with a response: missing segments, a total
    length or digest that does not match, or broken framing; its payload is
    null then. Continuations without a first record are left out.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                        ("digest", pa.string()), ("refers_to", pa.string()), ("origin", pa.string()),
                        ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(parse_archive(content.as_py())), schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, problems = [], []
            for r in batch.select(["type", "digest", "parts"]).to_pylist():
                payload, problem = None, None
                if r["type"] == "response":
                    payload, problem = response_payload(r["parts"], r["digest"])
                payloads.append(payload)
                problems.append(problem)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(payloads, pa.binary()), pa.array(problems, pa.string())],
                [*kept, "payload", "problem"])

    kept = ["record_id", "type", "uri", "digest", "refers_to"]
    records = save(spark.read.format("binaryFile").load(path).select("content")
                   .mapInArrow(parse, RECORD), "warc-records")
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "total", "block")
    whole = records.where("segment is null").select(*kept, F.array(part).alias("parts"))
    first = F.col("type") != "continuation"
    joined = (records.where("segment is not null")
              .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(*[F.max(F.when(first, F.col(c))).alias(c) for c in kept[1:]],
                   F.sort_array(F.collect_list(part)).alias("parts"))
              .where("type is not null"))
    return whole.unionByName(joined).mapInArrow(decode, T.StructType([
        *(RECORD[c] for c in kept), T.StructField("payload", T.BinaryType()),
        T.StructField("problem", T.StringType())]))


def response_payload(parts: list[dict], digest: str | None) -> tuple[bytes | None, str | None]:
    """The decoded body of a response's ordered segments, or what is wrong."""
    block = b"".join(p["block"] for p in parts)
    if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)):
        return None, "missing segments"
    if parts[-1]["total"] is None and len(parts) > 1 or parts[-1]["total"] not in (None, len(block)):
        return None, "total length differs"
    head, found, body = block.partition(b"\r\n\r\n")
    try:
        payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    except ValueError:
        return None, "broken framing"
    if not found:
        return None, "no HTTP header"
    if digest and digest != payload_digest(payload):
        return None, "digest differs"
    return payload, None


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and describe the
    payload that each page has, directly or through the page it revisits."""
    path = work_dir(spark, "llm", f"archives-{uuid.uuid4().hex}")
    write_archives(read(spark, tables_dir, "pages"), path)
    pages = save(read_archives(spark, path).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest")), "page-payloads")

    def page_id(record_id: str):
        return F.regexp_extract(record_id, r"^urn:page:(.*):\d+$", 1).try_cast("long")

    target = pages.where("type = 'response'").select(
        F.col("record_id").alias("target"), F.col("payload_bytes").alias("target_bytes"))
    return pages.join(target, F.col("refers_to") == F.col("target"), "left").select(
        page_id("record_id").alias("page_id"),
        F.coalesce("payload_bytes", "target_bytes").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), page_id("refers_to").alias("refers_to"))
