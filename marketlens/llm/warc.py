"""Writes web pages as WARC files and reads such files in parallel.

A payload may hold the text that starts a record, so a task that begins in the
middle of a file can't trust it. Every task therefore reports where each
candidate record would end and where the chain of records from it leaves the
task's range. Pointer jumping from the start of each file over those ranges
finds the records that can really be reached; everything else is payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.core import broadcast_if_small
from marketlens.session import reliable_checkpoint

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
SHORTEST_REVISITED = 100  # bytes
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RANGE_ROWS = 1_000_000  # file ranges that may be known to every task
RECORD = (
    "page_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for null. Line breaks in the value would end it, so they become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page (page_id, url, html) to WARC files in the new folder ``path``.

    Pages with equal html of at least ``SHORTEST_REVISITED`` bytes are stored
    once: the smallest page_id is a response and the others are revisit records
    that name it. Rows that repeat this smallest page_id are responses too, and
    so are equal pages that all lack an id. A null html is an empty payload; a
    null url or page_id leaves its header out or empty. ``date`` is the time of
    capture.
    """
    html, page = F.coalesce("html", F.lit("")), F.col("page_id").cast("string")
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha2(html, 256).alias("digest"))
    first = (
        rows.where(F.col("size") >= SHORTEST_REVISITED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    )
    rows = rows.join(broadcast_if_small(reliable_checkpoint(first)), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC),
        F.when(revisit, F.lit("WARC-Type: revisit\r\n")).otherwise(F.lit("WARC-Type: response\r\n")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(page, F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(
            _header("WARC-Profile", F.lit(IDENTICAL)),
            _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        )).otherwise(F.lit("")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END), F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).text(path)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """What follows each start-of-record text, with the file range it was read from.

    span is the length that the record has according to its headers, null where
    there are none.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range")
    )
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)content-length: *(\d{1,18}) *(?:\r\n|$)", 1)
    ended = F.octet_length(head) < F.octet_length("value")
    span = F.octet_length(head) + 2 * len(END) + F.expr("try_cast(nullif(__length, '') as long)")
    return lines.withColumn("__length", length).select(
        "file", "range", F.octet_length("value").cast("long").alias("size"), F.when(ended, span).alias("span"), "value"
    )


CHAIN = "file long, range long, total long, at long, leaves long"


def _follow_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate of a file range: where it starts and where its chain leaves the range (null: nowhere)."""

    def chains(key: tuple, lines: list) -> pa.RecordBatch:
        at, starts = 0, []
        for size, span in lines:
            starts.append((at - len(MAGIC), None if span is None else at + span))
            at += size + len(MAGIC)
        leaves: dict[int, int | None] = {}
        for start, end in reversed(starts):
            leaves[start] = end if end is None or end >= at - len(MAGIC) else leaves.get(end)
        found = [(*key, at, start, leaves[start]) for start, _ in starts]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["file", "range", "total", "at", "leaves"])

    key, lines = None, []
    for batch in batches:
        for file, start, size, span in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (file, start):
                if lines:
                    yield chains(key, lines)
                key, lines = (file, start), []
            lines.append((size, span))
    if lines:
        yield chains(key, lines)


def _reachable(chains: DataFrame) -> DataFrame:
    """(file, at): the places, from 0 on, where the chain from a file's start enters another range or ends."""
    entries = chains.select("file", F.col("leaves").alias("at")).where("at is not null").distinct()
    jumps = chains.join(entries, ["file", "at"], "left_semi").unionByName(chains.where("at = 0")).distinct()
    jumps = reliable_checkpoint(jumps.select("file", "at", "leaves"))
    reached, count = reliable_checkpoint(jumps.where("at = 0").select("file", "at")), 0
    while (now := reached.count()) != count:
        count = now
        reached = reliable_checkpoint(reached.unionByName(
            reached.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at")).where("at is not null")
        ).distinct())
        onward = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
        jumps = reliable_checkpoint(
            jumps.join(onward, ["file", "leaves"], "left").select("file", "at", F.coalesce("further", "leaves").alias("leaves"))
        )
    return reached


def _file_ranges(lines: DataFrame) -> tuple[DataFrame, bool]:
    """(file, range, base, entry): where each range begins and where the next record after that does.

    Also tells whether some record may be spread over several lines.
    """
    chains = reliable_checkpoint(lines.select("file", "range", "size", "span").mapInArrow(_follow_chains, CHAIN))
    in_file = Window.partitionBy("file").orderBy("range")
    ranges = chains.select("file", "range", "total").distinct()
    ranges = reliable_checkpoint(ranges.withColumn("base", F.sum("total").over(in_file) - F.col("total")).drop("total"))
    placed = chains.join(ranges, ["file", "range"]).select("file", F.expr("at + base").alias("at"), F.expr("leaves + base").alias("leaves"))
    reached = _reachable(placed)
    later = Window.partitionBy("file").orderBy("at").rangeBetween(-len(MAGIC), Window.unboundedFollowing)
    marks = ranges.select("file", "range", "base", (F.col("base")).alias("at"), F.lit(None).cast("long").alias("entry")).unionByName(
        reached.select("file", F.lit(None).cast("long").alias("range"), F.lit(None).cast("long").alias("base"), "at", F.col("at").alias("entry"))
    )
    entries = marks.withColumn("entry", F.min("entry").over(later)).where("range is not null").drop("at")
    spread = lines.where("size > 0 and (span is null or span != size)").limit(1).count() > 0
    return reliable_checkpoint(entries), spread


PIECE = "file long, end long, at long, whole boolean, piece binary"


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of real records, each with the end of its record; whole if it is all of it."""
    key, at, following = None, 0, 0
    for batch in batches:
        rows = []
        for file, start, size, span, value, base, entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (file, start):
                key, at, following = (file, start), base, entry
            begin = at - len(MAGIC)
            if begin == following and span is not None:
                following = at + span
                rows.append((file, following, begin, span == size, value))
            elif following is not None and 0 <= begin < following:
                rows.append((file, following, begin, False, value))
            at += size + len(MAGIC)
        if rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["file", "end", "at", "whole", "piece"])


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(END.encode())
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    http, _, payload = block[: int(fields["content-length"])].partition(END.encode())
    size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), len(payload))
    page, refers = (fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") or None for k in ("warc-record-id", "warc-refers-to"))
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return page, kind, refers, fields.get("warc-target-uri"), size, digest, payload if kind == "response" else None


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in RECORD.split(", ")]
    for batch in batches:
        if batch.num_rows:
            columns = zip(*map(_parse, batch.column(0).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files: their headers' fields and, for responses, the payload.

    payload_bytes and payload_digest are those that the record states, which for
    a revisit are those of the page it refers to. Where a file is damaged, its
    records up to the damage are returned.
    """
    lines = _lines(spark, path)
    ranges, spread = _file_ranges(lines)
    if ranges.count() <= RANGE_ROWS:
        lines = lines.join(F.broadcast(ranges), ["file", "range"])
    else:
        lines = lines.withColumn("line", F.monotonically_increasing_id()).join(ranges, ["file", "range"])
        lines = lines.repartition("file", "range").sortWithinPartitions("file", "range", "line")
    cut = lines.select("file", "range", "size", "span", F.col("value").cast("binary").alias("value"), "base", "entry").mapInArrow(_cut_records, PIECE)
    records = cut.where("whole").select("piece")
    if spread:
        parts = cut.where("not whole").groupBy("file", "end").agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("parts"))
        joined = F.aggregate(
            F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.col("parts")[0]["piece"],
            lambda whole, part: F.concat(whole, F.lit(MAGIC).cast("binary"), part["piece"]),
        )
        records = records.unionByName(parts.select(joined.alias("piece")))
    return records.mapInArrow(_parse_records, RECORD)
