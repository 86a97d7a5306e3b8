"""Write web pages as WARC archives, normalise monolithic gzip archives, and read them by offset.

Spark's text writer makes each archive one gzip stream, which can only be read from its start.
Normalising inflates such a stream once and writes every record as a gzip member of its own,
together with an index of the members' offsets, so that any record can be read alone.

Archives are reached through Arrow's file systems (local and shared folders, HDFS, S3, GCS). A
repeated task writes to another file; only files that the index names count.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.storage import sized, written

RECORDS_PER_ARCHIVE = 5_000
SHORTEST_REVISITED = 1_000
BLOCK = 1 << 20

INDEX = "archive string, offset long, length long"
RECORD = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page (page_id, url, html); null html is an empty payload.

    Of pages with equal payloads of SHORTEST_REVISITED bytes or more, the one with the largest
    page_id is a response, and the others are revisits of it without a payload. If that page is
    there more than once, one of its rows (of different urls, the greatest) is the response.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", F.translate(F.coalesce("url", F.lit("")), "\r\n", "").alias("url"),
        html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html.cast("binary")).alias("digest"),
    )
    long = pages.filter((F.col("size") >= SHORTEST_REVISITED) & F.col("page_id").isNotNull())
    counted = long.groupBy("digest", "page_id", "url").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    kept = counted.groupBy("digest").agg(F.max(F.struct("page_id", "url", "n", "size")).alias("kept"), F.sum("n").alias("all"))
    kept = written(kept.filter("all > 1").drop("all"), "warc-kept")
    pages = pages.join(sized(kept), "digest", "left").withColumn("first", F.expr("page_id <=> kept.page_id and url = kept.url"))
    revisit = F.col("kept").isNotNull() & ~F.col("first")
    records = pages.withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    repeated = kept.filter("kept.n > 1")
    if not repeated.isEmpty():
        several = F.coalesce(F.col("first") & (F.col("kept.n") > 1), F.lit(False))
        once = records.filter(several).dropDuplicates(["digest"])
        others = repeated.select("digest", "kept", F.explode(F.sequence(F.lit(2), F.col("kept.n"))).alias("copy"))
        others = others.select("kept.page_id", "kept.url", F.lit("").alias("html"), "kept.size", "digest", "kept", F.lit(True).alias("revisit"))
        records = records.filter(~several).unionByName(once).drop("first").unionByName(others)
    revisit = F.col("revisit")
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    fields = [
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nPayload-Length: "), F.col("size").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("kept.page_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string")),
        F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n\r"),
    ]
    # The writer ends each record with the last line end.
    records = records.select(F.concat(*fields).alias("record"))
    records.write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def _opened(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


def split_records(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, closing line ends included, of an inflated archive that comes in blocks."""
    held = bytearray()
    needed = 0
    for block in blocks:
        held += block
        while True:
            if not needed:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                needed = head + 8 + int(re.search(rb"\r\nContent-Length: *(\d+)", held[: head + 2], re.IGNORECASE)[1])
            if len(held) < needed:
                break
            yield bytes(held[:needed])
            del held[:needed]
            needed = 0
    if held:
        raise ValueError("an archive ends within a record")


def _inflated(stream: pa.NativeFile) -> Iterator[bytes]:
    """Inflate a gzip stream of one or more members in bounded blocks."""
    inflater = zlib.decompressobj(31)
    while data := stream.read(BLOCK):
        while data:
            yield inflater.decompress(data, BLOCK)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(31)


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all archives of a folder with a gzip member for each record.

    Writes the archives to `target`/archives and their index (archive, offset, length) as a table
    to `target`/index, and returns the index.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                files, path = _opened(uri)
                name = f"{target}/archives/{uuid.uuid4().hex}.warc.gz"
                out_files, out_path = _opened(name)
                out_files.create_dir(out_path.rpartition("/")[0], recursive=True)
                lengths = []
                with files.open_input_stream(path, compression=None) as stream, out_files.open_output_stream(out_path, compression=None) as out:
                    for record in split_records(_inflated(stream)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        lengths.append(len(member))
                ends = np.cumsum(lengths, dtype=np.int64)
                columns = [pa.array([name] * len(lengths), pa.string()), pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.record_batch(columns, names=["archive", "offset", "length"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    archives.mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def parse_record(record: bytes) -> dict:
    """Fields of a record; size and digest are those of its payload, or as stated for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, _, value in lines}
    payload = rest[: int(fields["content-length"])]
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": fields["warc-record-id"][10:-1] or None, "url": fields["warc-target-uri"],
        "payload_bytes": int(fields["payload-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["warc-type"], "refers_to": fields.get("warc-refers-to", "<urn:page:>")[10:-1] or None,
        "payload": payload,
    }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each by its offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        archive, stream = None, None
        for batch in batches:
            found, held = [], 0
            for place in batch.to_pylist():
                if place["archive"] != archive:
                    archive = place["archive"]
                    files, path = _opened(archive)
                    stream = files.open_input_file(path)
                stream.seek(place["offset"])
                found.append(parse_record(gzip.decompress(stream.read(place["length"]))))
                held += len(found[-1]["payload"])
                if held > 16 * BLOCK:
                    yield pa.record_batch([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds, strict=True)], names=names)
                    found, held = [], 0
            yield pa.record_batch([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds, strict=True)], names=names)

    return index.mapInArrow(run, RECORD)
