"""Web pages as compressed WARC archives.

Each file is a Zstandard stream of its own: a skippable frame with a dictionary built from
the file's first records, then every record compressed by itself with that dictionary, so
single records can be fetched and small ones still compress well. Pages whose payload
was archived under another page become revisit records without a payload.

Null payloads are empty. Pages that are equal in id and payload are all responses, or all
revisits of the same page. A page without a URL gets its id as target. An empty table gives
archives without records.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlane.llm.arrow import map_batches
from flowlane.llm.storage import write_exact_bytes

LEAST_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 6
# Frame types of the WARC-Zstandard format: the dictionary, and a frame to be skipped.
DICTIONARY_FRAME = 0x184D2A5D
SPACER = struct.pack("<II", 0x184D2A50, 1)  # one byte follows: the writer's line end
END = b"\r\n\r\n"


def with_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add to each page's payload its digest and the page that it revisits, if any.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the largest
    id holds the payload.
    """
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    holders = (pages.where(F.octet_length("payload") >= least_bytes)
               .groupBy(digest.alias("digest"))
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    return (pages.withColumn("digest", digest).join(holders, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("holder").eqNullSafe(F.col("page_id")),
                                            F.col("holder"))).drop("holder"))


def header(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if another page holds the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + header([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    target = "".join(c for c in url or "" if c.isprintable() and c != " ") or f"urn:page:{page_id}"
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Target-URI", target), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/"
                                    "identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + header(fields) + block + END


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; a few records are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=LEVEL)
    except zstandard.ZstdError:  # too few samples to train on
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:])


def write_archives(pages: DataFrame, path: str, date: str, **options) -> None:
    """Write every page as a record to the archives under ``path``.

    ``date`` is when the pages were fetched (ISO 8601). A task holds ``SAMPLE_BYTES`` of
    records for its dictionary and passes the rest through.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "url", "payload", "digest", "refers_to")
        records = (record(*values, date) for batch in batches for part in
                   (batch.slice(i, 100) for i in range(0, batch.num_rows, 100))
                   for values in zip(*(part.column(part.schema.names.index(n)).to_pylist()
                                       for n in names)))
        sample, size = [], 0
        for item in records:
            sample.append(item)
            size += len(item)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        dictionary = build_dictionary(sample)
        content = dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        rows, held = [struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + SPACER], 0
        for source in (sample, records):
            for item in source:
                rows.append(compressor.compress(item) + SPACER)
                held += len(rows[-1])
                if held > SAMPLE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
                    rows, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    write_exact_bytes(with_records(pages, **options).transform(map_batches, compress, "value binary"), path, "\n")


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's WARC fields, HTTP fields and payload."""
    if not archive:
        return
    kind, size = struct.unpack_from("<II", archive)
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(archive)[8 + size:], read_across_frames=True), 1 << 20)

    def fields() -> dict[str, str]:
        found = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    while stream.readline():
        warc = fields()
        before = int(warc["Content-Length"])
        block = io.BytesIO(stream.read(before))
        stream.read(len(END))
        block.readline()
        http = {}
        while (line := block.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            http[name] = value
        yield warc, http, block.read()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``payload_bytes`` (of
    the full payload, also for revisits), ``refers_to`` and ``payload`` (null for revisits).
    """
    schema = ("page_id long, url string, record_type string, payload_digest string, "
              "payload_bytes long, refers_to long, payload binary")
    names = [field.split()[0] for field in schema.split(", ")]

    def page(value: str | None) -> int | None:
        digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for warc, http, payload in read_records(archive.as_py()):
                    response = warc["WARC-Type"] == "response"
                    rows.append((page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"],
                                 warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 int(http["Content-Length"]), page(warc.get("WARC-Refers-To")),
                                 payload if response else None))
                    held += len(payload)
                    if held > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("content").transform(map_batches, read, schema)
