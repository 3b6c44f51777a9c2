"""Metadata and plain-text records for archived web responses.

Each WARC ``response`` record gives two new ones that refer to it: a
``conversion`` with the text that a reader of the page sees, and ``metadata``
with the response's HTTP headers and digests. Both are text, so Spark's own
text writer makes valid WARC files of them, each file whole or absent.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
#: elements whose content isn't text, and those that begin a new line
UNREAD = ("script", "style", "template", "noscript")
LINES = frozenset("address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
                  "h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())
NAME = re.compile(r"/?\s*([A-Za-z][A-Za-z0-9]*)")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)
#: where the content of an unread element ends, in capitals or not
CLOSING = {name: re.compile(f"</{name}", re.I | re.A) for name in UNREAD}
#: a record: type, identifiers, date, header lines of its own, and its text
RECORD = ("record_id string, warc_type string, refers_to string, concurrent_to string, target_uri string, "
          "date string, content_type string, payload_digest string, content string")


def visible_text(page: str) -> str:
    """The text of an HTML page, one line for each block, without blank lines."""
    parts, at = [], 0
    while True:
        start = page.find("<", at)
        if start < 0:
            parts.append(page[at:])
            break
        parts.append(page[at:start])
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        found = NAME.match(page, start + 1)
        name = found and found[1].lower()
        if not name and not page.startswith(("<!", "<?"), start):
            parts.append("<")
            at = start + 1
            continue
        end = page.find(">", start)
        at = end + 1 if end >= 0 else len(page)
        if name in LINES:
            parts.append("\n")
        elif name in CLOSING and page[start + 1] != "/":
            close = CLOSING[name].search(page, at)
            at = close.start() if close else len(page)
    text = html.unescape("".join(parts)).replace("\r", "\n")
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[list[str], bytes]:
    """Status and header lines of an HTTP response, and its body."""
    head, _, body = block.partition(b"\r\n\r\n")
    return [line for line in head.decode("utf-8", "replace").split("\r\n") if line], body


def _decoded(lines: list[str], body: bytes) -> str:
    kind = next((line for line in lines if line.lower().startswith("content-type:")), "")
    charset = CHARSET.search(kind)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def derived_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``payload_digest``
    and ``block``, the HTTP message. The new records refer to its ``record_id``
    and to each other, and their identifiers follow from it, so reruns agree.
    ``payload_digest`` is kept, or made from the body where it is NULL. A NULL
    block is an empty message, whose conversion is empty.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source, uri, date, payload, block in zip(*(column.to_pylist() for column in batch.columns)):
                lines, body = split_response(block or b"")
                metadata, conversion = (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}"
                                        for kind in ("metadata", "conversion"))
                payload = payload or digest(body)
                fields = [f"source-payload-digest: {payload}", f"source-block-digest: {digest(block or b'')}",
                          *[f"source-http: {line}" for line in lines]]
                shared = {"refers_to": source, "target_uri": uri, "date": date, "payload_digest": payload}
                rows.append(shared | {"record_id": metadata, "warc_type": "metadata", "concurrent_to": conversion,
                                      "content_type": "application/warc-fields", "content": "\n".join(fields)})
                rows.append(shared | {"record_id": conversion, "warc_type": "conversion", "concurrent_to": metadata,
                                      "content_type": "text/plain; charset=utf-8",
                                      "content": visible_text(_decoded(lines, body))})
            yield pa.RecordBatch.from_pylist(
                rows, schema=pa.schema([(part.split()[0], pa.string()) for part in RECORD.split(", ")]))

    return (responses.select("record_id", "target_uri", "date", "payload_digest", F.col("block").cast("binary"))
            .mapInArrow(of_batches, RECORD))


#: header of each column; ``source payload digest`` has a name of its own, as the record's payload is its text
HEADERS = {
    "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
    "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri", "WARC-Date": "date",
    "WARC-Source-Payload-Digest": "payload_digest", "Content-Type": "content_type",
}
BRACKETED = {"record_id", "refers_to", "concurrent_to"}


def write_records(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files below ``path``, which must not exist yet."""
    def line(name: str, column: str):
        value = F.concat(F.lit("<"), column, F.lit(">")) if column in BRACKETED else F.col(column)
        return F.concat(F.lit(f"{name}: "), value)

    block = F.coalesce("content", F.lit(""))
    lines = [line(*header) for header in HEADERS.items()]
    lines += [F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(block, 256)),
              F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    (records.select(F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`write_records` wrote, with ``block_digest`` and ``content_length``."""
    rows = (spark.read.option("lineSep", f"\r\n\r\n{VERSION}\r\n").text(path)
            .select(F.regexp_replace("value", r"\r\n\r\n$", "").alias("value")))
    cut = F.instr("value", "\r\n\r\n")
    # a record without text ends with its header lines
    head = F.when(cut > 0, F.substring(F.col("value"), F.lit(1), cut - 1)).otherwise(F.col("value"))
    content = F.when(cut > 0, F.substring(F.col("value"), cut + 4, F.length("value"))).otherwise("")

    def header(name: str):
        found = F.regexp_extract("head", rf"(?:^|\r\n){name}: <?([^\r]*?)>?(?:\r|$)", 1)
        return F.when(found != "", found)

    return (rows.select(head.alias("head"), content.alias("content"))
            .select(*[header(name).alias(column) for name, column in HEADERS.items()], "content",
                    header("WARC-Block-Digest").alias("block_digest"),
                    header("Content-Length").cast("long").alias("content_length")))
