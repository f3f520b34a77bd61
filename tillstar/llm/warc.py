"""Web pages as WARC archives, and a merged index of what the archives hold.

Pages are written as WARC/1.1 records; a page whose payload another page
already has becomes a revisit of it. Reading an archive gives a capture run
sorted by URL key and time. The runs are dealt out by key range, and in each
range a loser tree merges them, so the index is in order as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.scratch import settle
from tillstar.session import fresh_dir

#: Payloads below this many bytes are stored again rather than revisited.
LEAST_REVISIT = 100
#: Payload bytes in one archive, on average; an archive is read by one task.
ARCHIVE_BYTES = 32 << 20
CAPTURED = "2000-01-01T00:00:00Z"

CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)
CAPTURE_ARROW = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
    ]
)


def _record(html: Column, revisit: Column) -> Column:
    """A record without its last byte, a line feed, which the text writer adds."""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    body = F.when(revisit, F.lit("")).otherwise(html)
    # A line break in a URL would end its header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Target-URI", url),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", page(F.col("refers_to"))),
                line("X-Payload-Length", F.col("n_bytes").cast("string")),
            ),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
        F.lit("\r\n\r"),
    )


def write_archives(pages: DataFrame, path: str, *, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes the one
    with the smallest id is a response and the others revisit it. A column
    ``captured_at`` (text such as 2024-05-01T10:00:00Z) gives the record dates.
    Null html is an empty payload.
    """
    dated = F.coalesce(F.col("captured_at").cast("string"), F.lit(CAPTURED)) if "captured_at" in pages.columns else F.lit(CAPTURED)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", dated.alias("captured_at"), html.alias("html")
    ).select("*", F.sha2("html", 256).alias("digest"), F.octet_length("html").cast("long").alias("n_bytes"))
    narrow = rows.select("page_id", "digest", "n_bytes")
    copied = (
        narrow.where(F.col("n_bytes") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 and first_id is not null")
        .drop("n")
    )
    revisits = (
        narrow.join(copied, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("first_id")))
        .select(F.col("page_id").alias("r_id"), F.col("digest").alias("r_digest"), F.col("first_id").alias("refers_to"))
        .distinct()
    )
    # Written first, so that the pages move only if the revisits are many.
    revisits = settle(revisits, "revisits")
    size = narrow.agg(F.avg("n_bytes")).first()[0] or 0
    records = rows.join(
        revisits, F.col("page_id").eqNullSafe(F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left"
    ).select(_record(F.col("html"), F.col("refers_to").isNotNull()).alias("value"))
    writer = records.write.option("lineSep", "\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, int(archive_bytes / max(size, 1)))).text(path)


HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        headers = {k.decode(): v.decode() for k, v in HEADER.findall(data, data.index(b"\r\n", at) + 2, body - 2)}
        end = body + int(headers["Content-Length"])
        if data[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"record at byte {at} does not end where its length says")
        yield at, headers, data[body:end]
        at = end + 4


def url_key(url: str) -> str:
    """Host labels from the right, then path and query: ``org,example)/a?b=1``."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    labels = host.removeprefix("www.").split(".")[::-1]
    where = f":{port}" if port and port not in (80, 443) else ""
    return ",".join(labels) + where + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "none") else None


def _capture(archive: str, offset: int, headers: dict[str, str], payload: bytes) -> dict:
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload at byte {offset} of {archive} does not have its digest")
    return {
        "url_key": url_key(headers["WARC-Target-URI"]),
        "captured_at": headers["WARC-Date"],
        "page_id": _page(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")),
        "archive": archive,
        "offset": offset,
    }


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is None, row["page_id"] or 0


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sorted capture run for each archive."""
    import gzip

    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            name = path.as_py().rpartition("/")[2]
            run = [_capture(name, *record) for record in read_records(gzip.decompress(data.as_buffer()))]
            yield pa.RecordBatch.from_pylist(sorted(run, key=_order), schema=CAPTURE_ARROW)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison for each level and row.

    Each inner node holds the run that lost there and the winner moves up, so
    after a row is taken only the matches on its run's path are played again.
    """
    n = len(runs)
    at = [0] * n
    keys: list[tuple] = [(0, _order(run[0])) if run else (1,) for run in runs]  # (1,): run is used up
    losers = [-1] * n

    def play(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and keys[winner] != (1,):
        yield runs[winner][at[winner]]
        at[winner] += 1
        keys[winner] = (0, _order(runs[winner][at[winner]])) if at[winner] < len(runs[winner]) else (1,)
        winner = play(winner)


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what one key range got; wherever the order breaks, a new run begins."""
    runs: list[list[dict]] = []
    for batch in batches:
        for row in batch.to_pylist():
            if runs and _order(runs[-1][-1]) <= _order(row):
                runs[-1].append(row)
            else:
                runs.append([row])
    merged = list(merge_runs(runs))
    for start in range(0, len(merged), 10_000):
        yield pa.RecordBatch.from_pylist(merged[start : start + 10_000], schema=CAPTURE_ARROW)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, ordered by URL key and time.

    Each partition holds a range of keys in order, and so do the partitions.
    Payloads are checked against their digests. No archives, no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = settle(files.mapInArrow(_runs, CAPTURE), "capture-runs")
    by_key = captures.repartitionByRange("url_key", "captured_at", F.col("page_id").asc_nulls_last())
    return by_key.mapInArrow(_merge_range, CAPTURE)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and index them.

    The result has a row for each page, null ids and repeated rows included,
    with the columns of ``CAPTURE``. Other columns are ignored.
    """
    path = fresh_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_captures(pages.sparkSession, path)
