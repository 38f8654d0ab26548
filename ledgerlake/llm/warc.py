"""WARC archives: a writer that stores repeated payloads once, and a reader that survives damage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType

from ledgerlake.llm.common import stored
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import SourceTables

log = logging.getLogger(__name__)

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema(
    [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
    + [(c, pa.string()) for c in ("record_type", "record_id", "url", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())]
)
#: Follows each record's gzip member: a member without content, which adds nothing to the archive.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Where a record can begin: a gzip member or a version line.
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


@F.pandas_udf(BinaryType())
def gzip_member(record: pd.Series) -> pd.Series:
    return record.map(lambda r: gzip.compress(r.encode(), 6, mtime=0))


def write_warc(pages: DataFrame, path: str, least: int = 100, file_bytes: int = 16 << 20) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``path``.

    Each record is a gzip member of its own, so damage costs the records it
    hits and no others.

    Of the rows with equal payloads of ``least`` bytes or more, that with the
    smallest id becomes the response and the others revisit it; rows that
    repeat this id as well are responses too. Shorter payloads are always
    responses. A null page has an empty payload. Files hold records of about
    ``file_bytes`` before compression, so that a reader can take each one whole.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col("bytes") + 500), F.lit(0)).alias("bytes")).first()
    repeated = (
        rows.where(F.col("bytes") >= least).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("digest").alias("first_digest"), "first_id")
    )
    # Stored first, so that Spark knows its size and moves the pages only if it is large.
    marked = rows.join(stored(repeated), (F.col("digest") == F.col("first_digest")) & (F.col("bytes") >= least), "left")
    again = F.col("page_id") != F.col("first_id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
        F.when(again, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    per_file = max(1, file_bytes * total["n"] // max(total["bytes"], 1))
    # The text writer puts the bytes out as they are, with the separator after each record.
    packed = marked.select(gzip_member(F.concat(head, F.lit(END), block, F.lit(END))).cast("string").alias("value"))
    packed.write.options(lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=per_file).text(path)


def differs(stated: str, data: bytes) -> bool:
    """Whether ``data`` has another digest than ``stated`` (``sha1:``, in hex or base 32); an unknown kind proves nothing."""
    kind, _, value = stated.lower().replace("-", "").partition(":")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(kind, data).digest()
    return value.rstrip("=") not in (found.hex(), base64.b32encode(found).decode().lower().rstrip("="))


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The record at ``at`` as (its end, its fields), or what is wrong with it."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return "header not ended"
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit() or "warc-type" not in fields:
        return "header incomplete"
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "length wrong"
    block = data[begin:end]
    if differs(fields.get("warc-block-digest", ""), block):
        return "digest differs"
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in http_head.decode("latin-1").split("\r\n")[1:])}
    digest, size = hashlib.sha256(block).hexdigest(), len(block)
    stated = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        digest, size = stated.removeprefix("sha256:") or None, int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    elif differs(stated, block):
        return "digest differs"
    return end + 4, {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": block,
    }


def _member(data: bytes, at: int, step: int = 1 << 16) -> tuple[int, bytes] | str:
    """The gzip member at ``at`` as (its end, its content), or what is wrong with it.

    Fed in small steps, so that reading a member never copies the rest of the archive.
    """
    member, parts, view = zlib.decompressobj(31), [], memoryview(data)
    try:
        while at < len(data) and not member.eof:
            parts.append(member.decompress(view[at : at + step]))
            at = min(at + step, len(data))
    except zlib.error:
        return "member damaged"
    return (at - len(member.unused_data), b"".join(parts)) if member.eof else "member cut off"


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a ``gap`` for each stretch of bytes that holds none.

    A record counts if its header, length and digest hold. After one that
    fails, reading goes on at the next gzip member or version line that starts
    a valid record; the bytes between are quarantined as one gap.
    """
    at, bad, why = 0, None, None
    while at < len(data):
        found, end, problem = [], at, "no record here"
        if START.match(data, at):
            if data[at] == 0x1F:
                got = _member(data, at)
                problem = got if isinstance(got, str) else None
                if problem is None:
                    end, inner = got
                    found = [r for r in salvage(inner)] if inner.startswith(b"WARC/") else []
                    valid = not inner or found and all(r["record_type"] != "gap" for r in found)
                    problem = None if valid else "member without a valid record"
            else:
                got = _record(data, at)
                problem = got if isinstance(got, str) else None
                if problem is None:
                    end, found = got[0], [got[1]]
        if problem is None:
            if bad is not None:
                yield {"record_type": "gap", "offset": bad, "length": at - bad, "problem": why}
                bad = None
            for r in found:
                yield r | {"offset": at, "length": end - at}
            at = end
            continue
        if bad is None:
            bad, why = at, problem
        later = START.search(data, at + 1)
        at = later.start() if later else len(data)
    if bad is not None:
        yield {"record_type": "gap", "offset": bad, "length": len(data) - bad, "problem": why}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, plain or compressed by record.

    A gap is a row of type ``gap`` with its place, length and ``problem``.
    Without ``payloads`` only their sizes and digests are returned. An empty
    folder gives no rows.
    """

    def read(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for r in salvage(data.as_py()):
                    rows.append(r | {"path": name.as_py()} | ({} if payloads else {"payload": None}))
                    held += len(rows[-1].get("payload") or b"")
                    if len(rows) >= 5000 or held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, from_arrow_schema(RECORDS))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every web page, read the archives back and list what each record holds.

    Stretches of the archives that can't be read are logged with their place.
    """
    path = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    write_warc(SourceTables(spark, source_dir).read("pages"), path)
    found = stored(read_warc(spark, path, payloads=False))
    lost = found.where("record_type = 'gap'")
    for r in lost.orderBy(F.desc("length")).limit(20).collect():
        log.warning("%s: %d bytes at %d unreadable: %s", r.path, r.length, r.offset, r.problem)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return found.where("record_type <> 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url"
    )
