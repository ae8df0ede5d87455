"""WARC archives written and read by Spark, with large payloads in chunks.

A payload never has to stand in a file as one piece. It is cut into chunks,
each a WARC segment record of its own: rows of record id, chunk number and
content, which carry the payload's digest up to there. A reader adds the
chunks to a running digest one by one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.session import fresh_dir
from cinestat.sources.tables import read_table

#: Characters of a payload that one record holds at most.
CHUNK_CHARS = 1 << 16
#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Records that a task hands on together, so that it never holds a large payload's chunks all at once.
GROUP_RECORDS = 16
VERSION, BREAK = "WARC/1.1", "\r\n"
#: A payload is also cut inside the version mark, which so only ever begins a record.
MARK = re.compile(r"(?<=WARC/)(?=1\.1)")

#: What a record holds of a payload.
CHUNK = [
    "record_id string", "chunk int", "page_id string", "record_type string", "refers_to string",
    "payload_bytes string", "payload_digest string", "content binary",
]
CHUNK_COLUMNS = [column.split()[0] for column in CHUNK]
PAGE_COLUMNS = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with the digest of each payload and, for repeated ones, the page it ``refers_to``.

    Of pages with equal payloads of enough bytes that with the smallest id is the
    response; rows that repeat its id are responses too. A null payload counts as empty.
    """
    payload = F.coalesce(pages["html"], F.lit(""))
    marked = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    long_enough = marked.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    groups = long_enough.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
    repeated = groups.filter("pages > 1").select("digest", "first_id")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return marked.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def chunks(payload: str, size: int) -> Iterator[str]:
    """The payload in pieces that hold no version mark; one empty piece for an empty payload."""
    for start in range(0, max(len(payload), 1), size):
        yield from MARK.split(payload[start : start + size])


def record(headers: dict[str, object], content: str) -> str:
    lines = [VERSION, *(f"{name}: {value}" for name, value in headers.items() if value is not None)]
    return BREAK.join(lines) + BREAK * 2 + content


def page_records(
    page_id: int | None, url: str | None, html: str, refers_to: int | None, chunk_chars: int, date: str
) -> Iterator[str]:
    """The records of one page, archived at ``date``: a revisit, or a response and its continuations."""
    name, running, size = f"<urn:uuid:{uuid.uuid4()}>", hashlib.sha256(), 0
    common = {"WARC-Date": date, "X-Page-ID": page_id, "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None}
    if refers_to is not None:
        data = html.encode()
        yield record(
            {
                "WARC-Type": "revisit", "WARC-Record-ID": name, **common, "X-Refers-To-Page": refers_to,
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Payload-Digest": f"sha256:{hashlib.sha256(data).hexdigest()}",
                "X-Payload-Length": len(data), "Content-Length": 0,
            },
            "",
        )
        return
    pieces = chunks(html, chunk_chars)
    number, content = 0, next(pieces, None)
    while content is not None:
        number, data, following = number + 1, content.encode(), next(pieces, None)
        running.update(data)
        size += len(data)
        yield record(
            {
                "WARC-Type": "continuation" if number > 1 else "response",
                "WARC-Record-ID": name if number == 1 else f"<urn:uuid:{uuid.uuid4()}>", **common,
                "WARC-Segment-Origin-ID": name if number > 1 else None, "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": size if following is None else None,
                "X-Digest-So-Far": f"sha256:{running.hexdigest()}", "X-Length-So-Far": size,
                "Content-Type": "text/html", "Content-Length": len(data),
            },
            content,
        )
        content = following


def write_archives(pages: DataFrame, path: str, chunk_chars: int = CHUNK_CHARS) -> None:
    """Writes every row of ``page_id, url, html`` to gzipped WARC files, repeated payloads as revisits."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch[c].array for c in columns)):
                ids = [None if pd.isna(i) else int(i) for i in (page_id, refers_to)]
                for group in batched(page_records(ids[0], url, html, ids[1], chunk_chars, date), GROUP_RECORDS):
                    yield pd.DataFrame({"value": group})

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["page_id", "url", "html", "refers_to"]
    # As strings, ids above 2^53 and nulls can share a column.
    rows = mark_revisits(pages).select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    rows.mapInPandas(write, "value string").write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def parse_record(text: str) -> tuple[str | int | bytes | None, ...]:
    """A record as a row of ``CHUNK``; a payload that one record holds whole is digested at once."""
    head, _, rest = text.partition(BREAK * 2)
    fields = dict(line.split(": ", 1) for line in head.split(BREAK) if ": " in line)
    content: bytes | None = rest.encode()[: int(fields["Content-Length"])]
    size, digest = fields.get("X-Payload-Length"), fields.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    number = int(fields.get("WARC-Segment-Number", 1))
    if not digest and number == 1 and "WARC-Segment-Total-Length" in fields:
        size, digest = str(len(content)), hashlib.sha256(content).hexdigest()
    return (
        fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number, fields.get("X-Page-ID"),
        fields["WARC-Type"], fields.get("X-Refers-To-Page"), size, digest or None, None if digest else content,
    )


def parse_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([parse_record(text) for text in batch["value"]], columns=CHUNK_COLUMNS)


def join_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Payloads from their chunks in order, of which one at a time is in memory besides the batch."""
    page, running, size = None, hashlib.sha256(), 0
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.chunk == 1 and page:
                done.append((*page, str(size), running.hexdigest()))
                page = None
            if row.payload_digest:
                done.append((row.page_id, row.record_type, row.refers_to, row.payload_bytes, row.payload_digest))
                continue
            if row.chunk == 1:
                page, running, size = (row.page_id, row.record_type, row.refers_to), hashlib.sha256(), 0
            running.update(row.content)
            size += len(row.content)
        yield pd.DataFrame(done, columns=PAGE_COLUMNS)
    if page:
        yield pd.DataFrame([(*page, str(size), running.hexdigest())], columns=PAGE_COLUMNS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the archives, with its payload's size and SHA-256.

    Only the chunks of payloads that didn't fit one record are shuffled with their content.
    """
    records = spark.read.option("lineSep", f"{BREAK * 2}{VERSION}{BREAK}").text(path)
    parsed = records.mapInPandas(parse_records, ", ".join(CHUNK))
    ordered = parsed.repartition("record_id").sortWithinPartitions("record_id", "chunk")
    pages = ordered.mapInPandas(join_chunks, ", ".join(f"{c} string" for c in PAGE_COLUMNS))
    return pages.select(
        F.col("page_id").cast("long"), F.col("payload_bytes").cast("long"), "payload_digest", "record_type",
        F.col("refers_to").cast("long"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages as WARC files and lists them as read back."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path)
