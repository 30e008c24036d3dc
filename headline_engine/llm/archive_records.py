"""Metadata and plain-text records derived from web-archive responses.

Each WARC response gives two records that refer back to it: a metadata record
with what is known of the fetch and the page, and a conversion record with the
page's text.  Identifiers are derived from the response's, so reruns agree.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_engine.llm.page_text import text_blocks
from headline_engine.llm.words import pieces
from headline_engine.session import ship_package

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "payload_digest", "content")
SHAPE = (
    "warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, date string, "
    "content_type string, block_digest string, source_digest string, source_headers string, content string"
)


def digest(block: bytes) -> str:
    """The digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def intact(stated: str, block: bytes) -> str:
    """Whether the block has the stated digest: yes, no, or unknown for an algorithm or encoding not known here."""
    name, _, value = stated.strip().partition(":")
    name, value = name.lower().replace("-", ""), value.strip().rstrip("=")
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return "unknown"
    own = hashlib.new(name, block).digest()
    # The encodings of one digest differ in length.
    if len(value) == len(own.hex()):
        return "yes" if value.lower() == own.hex() else "no"
    if len(value) == len(base32 := base64.b32encode(own).decode().rstrip("=")):
        return "yes" if value.upper() == base32 else "no"
    if len(value) == len(base64_ := base64.urlsafe_b64encode(own).decode().rstrip("=")):
        return "yes" if value.replace("+", "-").replace("/", "_") == base64_ else "no"
    return "unknown"


def _derived(response: dict) -> Iterator[tuple]:
    """The metadata and the conversion record of one response."""
    content = response["content"] or b""
    head, blank, body = content.partition(b"\r\n\r\n")
    if not blank and not head.startswith(b"HTTP/"):
        head, body = b"", content
    headers = head.decode("utf-8", "replace")
    charset = next(
        (part.partition("=")[2].strip(" \"'") for line in headers.lower().split("\r\n") if line.startswith("content-type:")
         for part in line.split(";") if part.strip().startswith("charset=")), "utf-8",
    )
    try:
        page = body.decode(charset, "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    payload = response["payload_digest"] or digest(body)
    name = response["record_id"] or digest(content + (response["target_uri"] or "").encode())
    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}')}>" for kind in ("metadata", "conversion")]
    text = "\n".join(text for _, text in text_blocks(page)[0])
    status = headers.split("\r\n")[0].split(" ")[1:2]
    fields = {
        "sourceStatus": "".join(status),
        "sourcePayloadDigest": payload,
        "payloadIntact": intact(payload, body),
        "payloadLength": str(len(body)),
        "detectedCharset": charset,
        "textLength": str(len(text)),
    }
    lines = [*fields.items(), *(("sourceHeader", line) for line in headers.split("\r\n") if line)]
    facts = "".join(f"{key}: {value}\r\n" for key, value in lines)
    for kind, own, other, mime, block in (
        ("metadata", ids[0], ids[1], "application/warc-fields", facts),
        ("conversion", ids[1], ids[0], "text/plain; charset=utf-8", text),
    ):
        yield (
            kind, own, response["record_id"], other, response["target_uri"], response["date"],
            mime, digest(block.encode("utf-8", "replace")), payload, headers, block,
        )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SHAPE.split(", ")]
    for piece in pieces(batches, "content"):
        rows = [record for response in piece.to_pylist() for record in _derived(response)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response, linked to it by ``refers_to`` and to each other by ``concurrent_to``.

    ``responses`` needs record_id, target_uri, date, payload_digest (strings)
    and content, the bytes of the HTTP message; further columns are ignored.
    The response's HTTP header lines and payload digest are kept as they are, also
    in the metadata record's text; a missing digest is computed.  Null or empty content gives an empty text.  A
    response given twice gives its records twice, with the same identifiers.
    """
    ship_package(responses.sparkSession)
    texts = [F.col(c).cast("string").alias(c) for c in RESPONSE_COLUMNS[:-1]]
    return responses.select(*texts, F.col("content").cast("binary").alias("content")).mapInArrow(_records, SHAPE)


def record_bytes(records: DataFrame) -> DataFrame:
    """Add ``record``: each derived record as it stands in a WARC file, headers first."""
    block = F.encode("content", "UTF-8")

    def line(name: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), column, F.lit("\r\n")))

    head = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", "warc_type"),
        line("WARC-Record-ID", "record_id"),
        line("WARC-Refers-To", "refers_to"),
        line("WARC-Concurrent-To", "concurrent_to"),
        line("WARC-Target-URI", "target_uri"),
        line("WARC-Date", "date"),
        line("WARC-Block-Digest", "block_digest"),
        line("Content-Type", "content_type"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n")),
    )
    return records.withColumn("record", F.concat(F.encode(head, "UTF-8"), block, F.encode(F.lit("\r\n\r\n"), "UTF-8")))
