"""WARC archives with revisit records, and a globally ordered capture index merged from sorted runs."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always stored, as a revisit record would be no smaller.
MIN_REVISIT_BYTES = 100
#: An archive file is closed once it has this many bytes, so it is larger by one record at most.
FILE_BYTES = 32_000_000
#: Bytes unpacked at once. What follows a record in its chunk is copied, so chunks are short.
CHUNK_BYTES = 16_384
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, file string, offset long")
_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in CAPTURE.split(", "))])


def capture_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                    time_col: str | None = None, crawl_time: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page, in a column ``record``, without the blank lines that end it.

    Of the pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest id is a
    response; the others are revisits of it and hold its HTTP header only. A null payload is empty; a null URL is
    empty; white space in URLs is percent-encoded. Pages without an id are responses and are never referred to.
    ``captured_at`` is ``crawl_time`` unless ``time_col`` (a timestamp) is given and not null.
    """
    when = F.lit(crawl_time)
    if time_col:
        when = F.coalesce(F.date_format(F.to_utc_timestamp(time_col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), when)
    html = F.coalesce(F.col(html_col), F.lit(""))
    page = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), when.alias("at"),
                        html.alias("html"), F.octet_length(html).alias("n"), F.sha2(html, 256).alias("digest"))
    first = page.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    page = page.join(first.where("copies > 1").select("digest", "first"), "digest", "left")
    revisit = (F.col("first") != F.col("id")) & F.col("first").isNotNull()
    url = F.regexp_replace("url", r"[\s\x00-\x1F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))

    def name(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")), F.lit("\r\nWARC-Date: "), F.col("at"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    return page.select(record.alias("record"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member of its own, without the zero byte that ends it, and the number of its file in the task.

    The last byte is the highest of the record's length, so it is zero below 16 MiB. Longer records are followed by an
    empty member, which ends in zero too.
    """
    written = 0
    for batch in batches:
        for record in batch.column(0):
            member = gzip.compress(record.as_py().encode() + b"\r\n\r\n", 6, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            yield pa.RecordBatch.from_arrays([pa.array([written // FILE_BYTES], pa.int64()), pa.array([member[:-1]], pa.binary())], ["volume", "member"])
            written += len(member)


def write_archives(records: DataFrame, path: str) -> None:
    """Writes a column ``record`` to WARC files of about ``FILE_BYTES`` bytes at most in the new folder ``path``.

    Every record is a gzip member, so it can be read from its offset without what stands before it. Spark's text writer
    stores the members; the separator that it puts behind each is the member's own last byte.
    """
    packed = records.select("record").mapInArrow(_packed, "volume long, member binary")
    packed.select("volume", F.col("member").cast("string")).write.partitionBy("volume").option("lineSep", "\0").text(path)


def url_key(url: str) -> str:
    """A sort key of a URL: host labels from the right, then the path and query; scheme, ``www.``, port and fragment are left out."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.lower()).partition("#")[0]
    host, slash, path = re.match(r"([^/?]*)(/?)(.*)", rest, re.S).groups()
    labels = host.rpartition("@")[2].partition(":")[0].removeprefix("www.").split(".")
    return f"{','.join(reversed(labels))}){slash or '/'}{path}"


def _members(content: bytes) -> Iterator[tuple[int, bytes]]:
    """The offset and unpacked bytes of each gzip member."""
    view, at = memoryview(content), 0
    while at < len(view):
        start, unpack, parts = at, zlib.decompressobj(31), []
        while not unpack.eof:
            chunk = view[at:at + CHUNK_BYTES]
            if not chunk:
                raise ValueError(f"the gzip member at byte {start} has no end")
            parts.append(unpack.decompress(chunk))
            at += len(chunk)
        at -= len(unpack.unused_data)
        yield start, b"".join(parts)


def archive_records(content: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """The offset, header fields (lower-case names) and block of each record of a WARC file, gzipped or not.

    In a gzipped file, the offset is that of the gzip member that holds the record.
    """
    gzipped = content[:2] == b"\x1f\x8b"
    for start, data in _members(content) if gzipped else [(0, content)]:
        view, at = memoryview(data), 0
        while at < len(view):
            offset = start if gzipped else at
            end = data.index(b"\r\n\r\n", at)
            version, *lines = data[at:end].decode().split("\r\n")
            if not version.startswith("WARC/"):
                raise ValueError(f"no WARC record at byte {offset}")
            fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
            stop = end + 4 + int(fields["content-length"])
            yield offset, fields, view[end + 4:stop]
            at = stop + 4


def _page(record_id: str | None) -> int | None:
    """The page id in a record id, if it has one."""
    found = re.search(r"-?\d+(?=>$)", record_id or "")
    return int(found[0]) if found else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted capture run of each archive file. The payload of a response must match its digest."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            run = []
            for at, f, block in archive_records(content.as_py()):
                digest = f["warc-payload-digest"].removeprefix("sha256:")
                head = bytes(block[:4096]).partition(b"\r\n\r\n")[0]
                size = int(re.search(rb"(?i)content-length: (\d+)", head)[1])
                if f["warc-type"] == "response" and hashlib.sha256(block[len(head) + 4:]).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {path} at byte {at}")
                run.append((url_key(f["warc-target-uri"]), f["warc-date"], _page(f["warc-record-id"]), f["warc-target-uri"], f["warc-type"], size, digest, _page(f.get("warc-refers-to")), path, at))
            run.sort(key=_order)
            yield _batch(run)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(_ARROW), _ARROW)], schema=_ARROW)


def merge_runs(runs: list[Iterator[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Merges sorted runs with a loser tree: one comparison a level for each item, and one item a run in memory.

    Equal keys come out in the order of the runs.
    """
    k, heads = len(runs), [next(r, None) for r in runs]
    ranks = [(h is None, () if h is None else key(h), i) for i, h in enumerate(heads)]  # finished runs rank last
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node:2 * node + 2], key=ranks.__getitem__)
    best = winners[1] if k > 1 else 0
    while k and not ranks[best][0]:
        yield heads[best]
        heads[best] = head = next(runs[best], None)
        ranks[best] = (head is None, () if head is None else key(head), best)
        node = (best + k) // 2
        while node:
            if ranks[losers[node]] < ranks[best]:
                losers[node], best = best, losers[node]
            node //= 2


def _order(capture: tuple) -> tuple:
    """URL key, time and page id, pages without an id first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the runs of one range of keys; they arrive one after another, each sorted."""
    runs: list[list[pa.RecordBatch]] = []
    before = None
    for batch in batches:
        file = batch.column("file")
        starts = [i for i in range(len(file)) if i == 0 or file[i] != file[i - 1]]
        for a, b in zip(starts, [*starts[1:], len(file)]):
            if file[a].as_py() != before:
                runs.append([])
            before = file[a].as_py()
            runs[-1].append(batch.slice(a, b - a))
    streams = [(tuple(r.values()) for b in run for at in range(0, len(b), 1000) for r in b.slice(at, 1000).to_pylist()) for run in runs]
    rows = []
    for row in merge_runs(streams, _order):
        rows.append(row)
        if len(rows) == 10_000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the WARC files at ``path``, in the order of URL key, time and page id over all partitions.

    Every file gives a sorted run. Ranges of the whole sort key are dealt to tasks, so one URL may fill several,
    and each task merges its parts of the runs. There are as many ranges as files, so that a task holds about as many
    captures as one file does, however many files there are.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    runs = files.select("path", "content").mapInArrow(_captures, CAPTURE)
    order = ["url_key", "captured_at", "page_id"]
    return runs.repartitionByRange(max(1, files.select("path").count()), *order).sortWithinPartitions("file", *order).mapInArrow(_merge_partition, CAPTURE)
