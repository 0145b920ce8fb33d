"""Write pages as WARC archives and assemble captures from their records.

Each page becomes a response, a request and a metadata record, the latter two
naming the response in ``WARC-Concurrent-To``. A payload that an earlier page
already has is not stored again: the page gets a revisit record that refers to the
first response, with the HTTP headers but without the payload. Reading goes the
other way: the records of all archives are parsed file by file and joined to one
row per capture through those identifiers.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table, shared_path, stored

CRLF = "\r\n"
CAPTURE_URN = "urn:capture:"
#: Payload bytes in one archive file, about; a reader holds one file at a time.
FILE_BYTES = 32 << 20

RECORDS = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "declared_digest string, http_length long, payload_bytes long, payload_digest string, payload binary"
)


def _record(kind: str, record_id: Column, headers: list[Column | None], content_type: str, block: Column) -> Column:
    """One record without the two line ends that close it."""
    lines = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: <"), record_id, F.lit(">" + CRLF)]
    for header in headers:
        lines.append(F.coalesce(header, F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit(f"Content-Type: {content_type}{CRLF}Content-Length: "), length, F.lit(CRLF * 2), block)


def _header(name: str, *value: Column) -> Column:
    """A header line; null if the value is null."""
    return F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))


def write_archives(
    pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", body: str = "html", least_bytes: int = 100
) -> None:
    """Write one capture for each page under ``path`` as gzipped WARC files.

    Of pages with equal payloads of ``least_bytes`` bytes or more, the one with the
    smallest key stores the payload and the others revisit it. ``date`` is the capture
    time, such as 2024-03-01T00:00:00Z. A null body is an empty payload, a null URL
    leaves the target out, and line ends in a URL are percent-encoded. Every row is a
    capture with a name of its own, so keys can be null or repeat. No pages give no records.
    """
    body_text = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(
        F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.uuid()).alias("id"),
        F.col(key).alias("key"),
        F.replace(F.replace(F.col(url), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        body_text.alias("body"),
        F.octet_length(body_text).alias("size"),
        F.unhex(F.sha2(body_text.cast("binary"), 256)).alias("digest"),
    )
    rows = stored(rows, "named-captures")  # a later read would name them anew
    long = rows.where(F.col("size") >= least_bytes)
    first = F.min(F.struct(F.col("key").isNull(), "key", "id"))["id"].alias("first")
    copied = long.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1")
    copied = stored(copied.drop("n"), "copied-payloads")
    rows = rows.join(copied, "digest", "left")
    average = rows.agg(F.avg("size")).first()[0] or 0

    name = lambda part, of="id": F.concat(F.lit(CAPTURE_URN), F.col(of), F.lit(f":{part}"))
    target = _header("WARC-Target-URI", F.col("url"))
    when = F.lit(f"WARC-Date: {date}{CRLF}")
    digest = _header("WARC-Payload-Digest", F.lit("sha256:"), F.lower(F.hex("digest")))
    concurrent = _header("WARC-Concurrent-To", F.lit("<"), name("response"), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(CRLF * 2),
    )
    answer = "application/http; msgtype=response"
    response = _record("response", name("response"), [when, target, digest], answer, F.concat(http, F.col("body")))
    refers = _header("WARC-Refers-To", F.lit("<"), name("response", "first"), F.lit(">"))
    profile = F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}")
    revisit = _record("revisit", name("response"), [when, target, digest, refers, profile], answer, http)
    resource = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    asked = F.concat(
        F.lit("GET "), F.when(resource.startswith("/"), resource).otherwise(F.concat(F.lit("/"), resource)),
        F.lit(f" HTTP/1.1{CRLF}Host: "), F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
        F.lit(CRLF * 2),
    )
    request = _record(
        "request", name("request"), [when, target, concurrent], "application/http; msgtype=request", asked
    )
    fields = F.coalesce(F.concat(F.lit("capture-key: "), F.col("key").cast("string"), F.lit(CRLF)), F.lit(""))
    metadata = _record("metadata", name("metadata"), [when, target, concurrent], "application/warc-fields", fields)

    is_first = F.col("first").isNull() | (F.col("first") == F.col("id"))
    capture = F.concat_ws(CRLF * 2, F.when(is_first, response).otherwise(revisit), request, metadata)
    writer = rows.select(capture).write.option("lineSep", CRLF * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(FILE_BYTES // (average + 1000)))).text(path)


def parse_archive(content: bytes, with_payload: bool = True) -> Iterator[dict]:
    """The records of one archive file, gzipped or not, in file order.

    The payload of a request, response or revisit is what follows the HTTP headers;
    of any other record it is the whole block. A file that ends inside a record
    raises ``ValueError``.
    """
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    file = io.BufferedReader(file, 1 << 20)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        head: dict[str, str] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head.setdefault(name.strip().lower(), value.strip())
        length = int(head["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"record {head.get('warc-record-id')} breaks off")
        http_length = None
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            for field in http.split(b"\r\n")[1:]:
                name, _, value = field.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    http_length = int(value)
        else:
            payload = block
        named = lambda key: head[key].strip("<>") if key in head else None
        yield {
            "type": head.get("warc-type"),
            "record_id": named("warc-record-id"),
            "concurrent_to": named("warc-concurrent-to"),
            "refers_to": named("warc-refers-to"),
            "target_uri": named("warc-target-uri"),
            "date": head.get("warc-date"),
            "declared_digest": head.get("warc-payload-digest"),
            "http_length": http_length,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "payload": payload if with_payload or head.get("warc-type") == "metadata" else None,
        }


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of all archives under ``path``.

    Without ``with_payload`` only metadata records keep theirs; length and digest are
    always those of the bytes read.
    """
    schema = pa.schema(
        [(f.name, {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}.get(f.dataType.simpleString(), pa.string()))
         for f in spark.createDataFrame([], RECORDS).schema]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py(), with_payload):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit with the request and metadata that name it.

    Records meet under the identifier in ``concurrent_to``, or their own where they
    name none. ``response``, ``request`` and ``metadata`` are structs of the record's
    columns, null where the capture lacks that record. Of several records of a kind the
    one with the smallest identifier is shown, and ``n_records`` counts all.
    """
    record = F.struct(*[F.col(c) for c in ("record_id", *[c for c in records.columns if c != "record_id"])])
    of = lambda *kinds: F.min(F.when(F.col("type").isin(*kinds), record))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("response", "revisit").alias("response"),
        of("request").alias("request"),
        of("metadata").alias("metadata"),
        F.count("*").alias("n_records"),
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture's payload."""
    pages = read_table(spark, folder, "pages")
    path = shared_path(spark, "archives")
    write_archives(pages, path, date="2024-03-01T00:00:00Z")
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    # What has no key gives an empty string.
    found = lambda text, pattern: F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    stores = F.col("response.type") == "response"
    return captures.select(
        found(F.col("metadata.payload").cast("string"), r"capture-key: (.*)\r\n").alias("page_id"),
        F.when(stores, F.col("response.payload_bytes")).otherwise(F.col("response.http_length")).alias("payload_bytes"),
        F.when(stores, F.col("response.payload_digest"))
        .otherwise(F.regexp_replace("response.declared_digest", "^sha256:", ""))
        .alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(~stores, found(F.col("response.refers_to"), f"^{CAPTURE_URN}(.*):[^:]*:response$")).alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )
