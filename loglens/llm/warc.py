"""WARC archives: write web pages as records, and read archives back even where they are damaged.

The reader checks every record. After a failed check it looks for the next compressed member or version line that
holds a valid record, also inside a member, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import tables
from loglens.workspace import run_folder

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
DAMAGED = "damaged member"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A new file is begun once one has so many bytes.
FILE_BYTES = 16 << 20
#: Pages with shorter payloads are stored again rather than referred to.
REFER_FROM = 1000
DATE = "2025-01-01T00:00:00Z"

_log = logging.getLogger(__name__)


@dataclass
class Found:
    """A record (with headers) or a gap (with the reason) at a byte range of a file.

    What lies inside a compressed member has the range of the member; a gap after a damaged one begins where it does.
    """

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    gap: str | None = None


def record(kind: str, record_id: str, url: str | None, payload: bytes, refers_to: str | None = None,
           date: str = DATE) -> bytes:
    """One uncompressed record; a revisit names its payload's size and digest but doesn't hold it."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if kind == "response" else b""
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}", "WARC-Payload-Length": len(payload),
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def sha1_digest(value: str) -> bytes | None:
    """The bytes of a SHA-1 digest header in hex or base32; none for other kinds, empty if it is garbled."""
    kind, _, digits = value.partition(":")
    if kind.lower() != "sha1" or len(digits) not in (32, 40):
        return None
    try:
        return bytes.fromhex(digits) if len(digits) == 40 else base64.b32decode(digits.upper())
    except ValueError:
        return b""


def parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | str:
    """The headers, block and end of the record at ``at``, or why there is no valid one."""
    if not data.startswith(VERSION, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "headers cut off"
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal():
        return "no content length"
    end = head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong content length"
    block = data[head + 4:end]
    digest = sha1_digest(headers.get("warc-block-digest", ""))
    if digest is not None and hashlib.sha1(block).digest() != digest:
        return "wrong block digest"
    return headers, block, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the compressed member at ``at`` as far as it can be read, its end, and why it ends early."""
    reader, parts = zlib.decompressobj(31), []
    while at < len(data):
        part, before = data[at:at + 65536], reader.copy()
        try:
            parts.append(reader.decompress(part))
        except zlib.error:
            # Once more in single bytes, which gives all content before the damage.
            for i in range(len(part)):
                try:
                    parts.append(before.decompress(part[i:i + 1]))
                except zlib.error:
                    return b"".join(parts), at + i, DAMAGED
        at += len(part)
        if reader.eof:
            return b"".join(parts), at - len(reader.unused_data), None
    return b"".join(parts), at, "member cut off"


def _records(content: bytes, at: int, end: int, damaged: bool) -> Iterator[Found]:
    """The valid records in a member's content and the gaps between them.

    Damage may have changed content before it was noticed, so a damaged member's records need a block digest.
    """
    inner, reason = 0, None
    while inner < len(content):
        read = parse(content, inner)
        if damaged and not isinstance(read, str) and not sha1_digest(read[0].get("warc-block-digest", "")):
            read = "no block digest in a damaged member"
        if isinstance(read, str):
            reason = reason or read
            after = content.find(VERSION, inner + 1)
            inner = len(content) if after < 0 else after
            continue
        if reason:
            yield Found(at, end - at, gap=reason)
            reason = None
        yield Found(at, end - at, read[0], read[1])
        inner = read[2]
    if reason:
        yield Found(at, end - at, gap=reason)


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive, compressed or not, and the gaps between them, in order."""
    at, lost, reason = 0, None, ""
    # Up to where the last damaged member was read, and the headers of its records: they may turn up again there.
    read_to, known = 0, []
    # The next place of each mark, kept until it is passed: a mark that doesn't come again is sought only once.
    ahead = dict.fromkeys((MEMBER, VERSION), 0)
    while at < len(data):
        if data.startswith(MEMBER, at):
            content, end, problem = _member(data, at)
            found = list(_records(content, at, end, problem == DAMAGED))
            whole = problem is None
            if found and found[-1].gap:
                problem = problem or found[-1].gap
                found.pop()
        else:
            read = parse(data, at)
            whole = not isinstance(read, str)
            problem, end = (None, read[2]) if whole else (read, at)
            found = [Found(at, end - at, read[0], read[1])] if whole else []
        if at < read_to:
            found = [f for f in found if f.gap or f.headers not in known]
        if lost is not None and found:
            yield Found(lost, at - lost, gap=reason)
            lost = None
        yield from found
        if whole and problem and found:  # a member that goes bad after valid records
            yield Found(at, end - at, gap=problem)
        elif problem and lost is None:
            lost, reason = at, problem
        if whole:
            at = end
            continue
        if found:
            known = (known if at < read_to else []) + [f.headers for f in found]
            read_to = max(read_to, end)
        for mark, place in ahead.items():
            if place <= at:
                place = data.find(mark, at + 1)
                ahead[mark] = len(data) if place < 0 else place
        at = min(ahead.values())
    if lost is not None:
        yield Found(lost, len(data) - lost, gap=reason)


def write_archives(pages: DataFrame, folder: str, refer_from: int = REFER_FROM) -> DataFrame:
    """Write ``page_id, url, html`` as compressed WARC files under ``folder``; returns ``path, records, bytes``.

    Of equal payloads of at least ``refer_from`` bytes, the page with the largest id is written as a response and
    the others as revisits of it; shorter ones are all responses. A null html is empty and a page without an id
    never refers to others. The folder must be reachable from all executors. Only the files in the result count:
    a task that is run again writes new files.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    digest = F.sha1(F.coalesce("html", F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", digest.alias("digest"))
    copies = (
        pages.where(size >= refer_from).groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    )
    revisits = pages.where(size >= refer_from).select("page_id", "digest").join(copies, "digest").where(
        "page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name = lambda page: "urn:page:" + ("none" if page is None else str(page))
        out, path, records = None, "", 0
        done: list[tuple[str, int, int]] = []
        for batch in batches:
            for page, url, html, refers in zip(*batch.columns):
                if out is None:
                    path, records = posixpath.join(top, f"{uuid.uuid4().hex}.warc.gz"), 0
                    out = store.open_output_stream(path, compression=None)
                refers = refers.as_py()
                raw = record("response" if refers is None else "revisit", name(page.as_py()), url.as_py(),
                             (html.as_py() or "").encode(), None if refers is None else name(refers))
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(packer.compress(raw) + packer.flush())
                records += 1
                if out.tell() >= FILE_BYTES:
                    done.append((path, records, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((path, records, out.tell()))
            out.close()
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], ["path", "records", "bytes"])

    return tables.stored(rows.mapInArrow(write, "path string, records long, bytes long"), "archives")


RECORDS = ("path string, offset long, length long, gap string, type string, record_id string, url string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records and gaps of the archives in column ``path``, which lie in the file system of ``folder``.

    A gap has its reason in ``gap`` and no other columns but its place. A record's ``payload`` is its body
    without the HTTP headers; a revisit has none, and ``payload_digest`` and ``payload_bytes`` describe the
    payload it refers to. No archives give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        pack = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    data = file.read()
                rows, held = [], 0
                for found in salvage(data):
                    h = found.headers
                    revisit = h.get("warc-type") == "revisit"
                    payload = None if found.gap or revisit else found.block.partition(b"\r\n\r\n")[2]
                    size = h.get("warc-payload-length") if payload is None else len(payload)
                    digest = h.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((
                        path, found.offset, found.length, found.gap, h.get("warc-type"),
                        *(h[k].strip("<>") if k in h else None for k in ("warc-record-id", "warc-target-uri", "warc-refers-to")),
                        digest if payload is None else hashlib.sha1(payload).hexdigest(),
                        None if size is None else int(size), payload,
                    ))
                    held += len(payload or b"")
                    if held > 8 << 20:
                        yield pack(rows)
                        rows, held = [], 0
                if rows:
                    yield pack(rows)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages of a data folder, written to archives in the cluster's shared folder and read back.

    Places and reasons of damaged bytes are kept beside the records in the table ``warc-records``; a warning names it.
    """
    folder = run_folder(spark, "warc")
    found = read_archives(write_archives(tables.read(spark, data_dir, "pages"), folder), folder)
    found = tables.stored(found.drop("payload"), "warc-records")
    gaps = found.where("gap is not null").agg(F.count(F.lit(1)), F.sum("length")).first()
    if gaps[0]:
        _log.warning("%d damaged gaps of %d bytes are listed in %s", *gaps, found.inputFiles()[0].rpartition("/")[0])
    page = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    return found.where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
