"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record."""

import gzip
import uuid
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import slice_text_batches
from macropanel.storage.scratch import stage_to_parquet

# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new folder, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum id is
    written as a response record, and the others as revisit records that refer to it.

    Null html is written as an empty payload, a null url becomes ``about:blank``, and a row with a
    null id is always a response. Duplicate rows are written again with the same record id, and
    other columns are ignored. Spark commits the files, so failed tasks leave no partial output.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("text"),
        F.sha2(payload, 256).alias("digest"),
    )
    eligible = payloads.filter(
        F.col("page_id").isNotNull() & (F.length("text") >= min_revisit_bytes)
    )
    originals = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            members = [
                _compress_member(_record(page, date), compression_level)
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    joined = payloads.join(
        stage_to_parquet(originals.filter("copies > 1")), "digest", "left"
    )
    members = joined.mapInArrow(encode_batches, "member binary").select(
        F.col("member").cast("string")
    )
    members.write.text(folder, compression="none", lineSep="\0")


def _compress_member(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer restores as ``lineSep``.

    That byte is the most significant byte of the uncompressed size. When it is nonzero (records of
    16 MiB or more), an empty gzip member is appended to supply the trailing zero.
    """
    member = gzip.compress(record, compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    block = _HTTP_HEADER_TEMPLATE % len(page["text"]) + (
        b"" if is_revisit else page["text"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARS)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
