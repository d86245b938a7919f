"""Web archives (WARC 1.1) of page payloads: written, read back and reassembled.

A payload met before is archived as a revisit record that names the record holding it.
A block longer than ``segment_bytes`` is split: each later part is a continuation record
that names its origin and its number.  Reading groups continuations by origin, orders
them, verifies the total length and undoes the chunked framing of the HTTP message.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.workspace import new_folder

END = b"\r\n"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked", b"", b""])
RECORDS_PER_FILE = 4096  # with the segment size, bounds a file
BATCH_BYTES = 1 << 23


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as archives write digests."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def chunked(payload: bytes, size: int = 1 << 13) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)] + [b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts)


def unchunked(framed: bytes) -> bytes:
    """The payload out of chunked framing; an error where the framing is broken."""
    out, at = [], 0
    while True:
        line = framed.index(END, at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        part = framed[line + 2:line + 2 + size]
        if len(part) < size or framed[line + 2 + size:line + 4 + size] != END:
            raise ValueError("a chunk is shorter than its length says")
        out.append(part)
        at = line + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    lines = [f"{k}: {v}".encode() for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None]
    return END.join([b"WARC/1.1", *lines, b"", block])


def segments(fields: dict[str, object], block: bytes, size: int) -> Iterator[bytes]:
    """The record, or its first segment and the continuations where the block is longer than ``size``."""
    if len(block) <= size:
        yield record(fields, block)
        return
    name = fields["WARC-Record-ID"]
    yield record({**fields, "WARC-Segment-Number": 1}, block[:size])
    for number, at in enumerate(range(size, len(block), size), 2):
        total = len(block) if at + size >= len(block) else None
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:part{number}>",
                      "WARC-Date": fields["WARC-Date"], "WARC-Segment-Origin-ID": name,
                      "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, block[at:at + size])


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed archive stream."""
    while line := stream.readline():
        if line == END:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not the start of a record")
        fields = {}
        while (line := stream.readline()) not in (END, b""):
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield fields, block


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose last value is binary, of bounded size."""
    held: list[tuple] = []
    size = 0
    make = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 200
        if size > BATCH_BYTES:
            yield make()
            held, size = [], 0
    if held:
        yield make()


def _writer(segment_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def records_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_records() -> Iterator[tuple[bytes]]:
            for batch in batches:
                for i in range(batch.num_rows):
                    name, url, digest, origin, payload = (c[i].as_py() for c in batch.columns)
                    fields = {
                        "WARC-Type": "revisit" if origin else "response", "WARC-Record-ID": name,
                        "WARC-Date": "1970-01-01T00:00:00Z",  # the tables hold no time of capture
                        "WARC-Target-URI": "".join(url.split()) if url is not None else None,
                        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": origin}
                    block = b"" if origin else HTTP_HEAD + chunked(payload)
                    yield from ((r,) for r in segments(fields, block, segment_bytes))
        yield from _batches(all_records(), ["value"], [pa.binary()])
    return records_of


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html",
                   segment_bytes: int = 1 << 16, least_revisit: int = 0) -> None:
    """Archive every row of ``pages`` in compressed files below ``path``.

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    key becomes a response and the others revisits of it; smaller payloads are all responses.
    A NULL body is an empty payload, a NULL url leaves the address out, and a NULL key is
    written as ``null``.  A row that repeats its key and payload is archived again under a
    name of its own.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("key"), F.col(key).alias("order"),
                        F.col(url).alias("url"), payload.alias("payload")).withColumn("hash", F.xxhash64("payload"))
    known = rows.select("key", "hash", "order", F.octet_length("payload").alias("size"),
                        base32_sha1(F.col("payload")).alias("digest")).groupBy("key", "hash", "digest", "size").agg(
        F.min("order").alias("order"), F.count(F.lit(1)).alias("copies"))
    first = known.where(F.col("size") >= least_revisit).groupBy("digest").agg(
        F.coalesce(F.min("order").cast("string"), F.lit("null")).alias("first"))
    # The small side is hashed, so that the payloads need no sorting.
    plan = known.join(first, "digest", "left").drop("size", "order").hint("shuffle_hash")
    name = lambda k: F.concat(F.lit("<urn:page:"), F.url_encode(k), F.lit(":"), F.col("digest"))
    copy = F.when(F.col("copies") > 1, F.concat(F.lit(":"), F.monotonically_increasing_id())).otherwise("")
    named = rows.drop("order").join(plan, ["key", "hash"]).select(
        F.concat(name(F.col("key")), copy, F.lit(">")).alias("name"), "url", "digest",
        F.when(F.col("first") != F.col("key"), F.concat(name(F.col("first")), F.lit(">"))).alias("origin"), "payload")
    # The writer ends every value with the two line ends that close a record.
    named.mapInArrow(_writer(segment_bytes), "value binary").select(F.col("value").cast("string")).write \
        .option("lineSep", (END + END).decode()).option("compression", "gzip") \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _records(spark: SparkSession, path: str, in_segments: bool) -> DataFrame:
    """Records of the archives below ``path`` that are, or are not, part of a segmented one."""
    fields = ["warc-record-id", "warc-type", "warc-refers-to", "warc-payload-digest", "warc-segment-origin-id",
              "warc-segment-number", "warc-segment-total-length"]
    names = ["name", "type", "refers_to", "digest", "origin", "number", "total", "block"]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                        for found, block in read_records(stream):
                            if ("warc-segment-number" in found) == in_segments:
                                yield *(found.get(f) for f in fields), block
        yield from _batches(rows(), names, [pa.string()] * len(fields) + [pa.binary()])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parsed, ", ".join(f"{n} string" for n in names[:-1]) + ", block binary")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every archived page: ``key``, ``record_type``, ``payload`` (NULL for revisits), ``payload_bytes``,
    ``payload_digest`` and ``refers_to`` (the key of the page whose response holds a revisit's payload).

    A segmented record whose parts are missing or do not add up to its total length is an error.
    """
    parts = _records(spark, path, True).groupBy(F.coalesce("origin", "name").alias("name")).agg(
        F.max("type").alias("type"), F.max("digest").alias("digest"), F.max(F.col("total").cast("long")).alias("total"),
        F.array_sort(F.collect_list(F.struct(F.col("number").cast("int").alias("number"), "block"))).alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["block"]))
    joined = parts.select("name", F.lit("response").alias("type"), F.lit(None).cast("string").alias("refers_to"),
                          "digest", "total", block.alias("block"))
    whole = F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete segments of "), "name")).cast("binary"))
    columns = ["name", "type", "refers_to", "digest", "block"]
    records = _records(spark, path, False).select(columns).unionByName(
        joined.withColumn("block", whole).select(columns))

    @F.arrow_udf("binary")
    def payload_of(blocks: pa.Array) -> pa.Array:
        return pa.array([unchunked(b.as_py().partition(END + END)[2]) if b.is_valid else None for b in blocks],
                        pa.binary())

    page = lambda name: F.url_decode(F.split_part(name, F.lit(":"), F.lit(3)))
    read = records.select("name", "type", "refers_to", F.replace("digest", F.lit("sha1:"), F.lit("")).alias("digest"),
                          payload_of(F.when(F.col("type") == "response", F.col("block"))).alias("payload"))
    return read.select(page(F.col("name")).alias("key"), F.col("type").alias("record_type"),
                       F.col("digest").alias("payload_digest"), "payload",
                       F.octet_length("payload").cast("long").alias("payload_bytes"),
                       page(F.col("refers_to")).alias("refers_to"))


def archived_pages(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Archives ``pages`` below ``spark.checkpoint.dir``, reads them back and describes every record's full payload."""
    spark = pages.sparkSession
    path = new_folder(spark, "archives")
    write_archives(pages, path, key, url, body)
    described = read_archives(spark, path).select(
        "key", "payload_bytes", "payload_digest", "record_type", "refers_to")
    catalogue = new_folder(spark, "archive-catalogue")
    described.write.parquet(catalogue)
    records = spark.read.parquet(catalogue)
    sizes = records.where(F.col("record_type") == "response").groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("_held"))
    kind = pages.schema[key].dataType
    return records.join(sizes, "payload_digest", "left").select(
        F.col("key").try_cast(kind).alias(key), F.coalesce("payload_bytes", "_held").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").try_cast(kind).alias("refers_to"))
