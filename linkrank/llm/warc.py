"""WARC archives of pages, normalised so that every record can be read by itself.

Many tools compress a WARC file as one gzip stream, which has to be inflated from its
start to reach any record. The normaliser inflates such a file once, writes every record
as a gzip member of its own and notes where each begins in an index table beside the
archives. Readers then seek.

Files are read and written in the tasks through Arrow's file systems, in the folder that
the cluster shares. An archive is written under a passing name and renamed when it is
complete, so a lost or repeated task leaves nothing half done.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.ordering import join_per_key
from linkrank.session import run_dir
from linkrank.sources.files import read_table

# Payloads below this many bytes are stored each time: a reference would save nothing.
SHARED_BYTES = 100
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
LEVEL = 4
INDEX = "file string, offset long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: pages whose payload another page with a
    smaller id has too refer to the smallest such id. A null html is an empty payload."""
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    shared = rows.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", "digest")
    firsts = (
        shared.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
        .where("_last > refers_to")
        .drop("_last")
        .withColumnRenamed("digest", "_digest")
        .checkpoint()
    )
    same = (F.col("digest") == F.col("_digest")) & (F.col("page_id") > F.col("refers_to"))
    return join_per_key(rows, firsts, same, "left").drop("_digest")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record for every row of :func:`with_first_copies`, each file as one
    gzip stream. Repeated payloads become ``revisit`` records without a body. Records are
    dated by the time of writing; a page without an id gets a random record id."""
    revisit = F.col("refers_to").isNotNull()
    urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    body = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn(F.col("page_id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")), F.lit("")),
        F.coalesce(line("WARC-Refers-To", urn(F.col("refers_to"))), F.lit("")),
        F.when(revisit, line("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("Payload-Length", F.octet_length("html").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(END),
        body,
    )
    pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields (names in lower case), raw header and block of each record in turn."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = {
            name.strip().lower(): value.strip()
            for name, _, value in (x.decode("utf-8", "replace").partition(":") for x in head[1:])
        }
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("a WARC file ends within a record")
        yield fields, b"".join(head), block


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all gzip files of folder ``source`` as archives in ``target``, a gzip member
    for each record, and return their index: ``file, offset, length``. The index is stored
    in ``target/index``. An archive's name ends in a hash of the original's whole path, so
    originals that share a name stay apart."""
    archives = posixpath.join(target, "archives")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                disk, place = fs.FileSystem.from_uri(name)
                out, folder = fs.FileSystem.from_uri(archives)
                stem, path_hash = posixpath.basename(name).split(".")[0], hashlib.sha256(name.encode()).hexdigest()[:16]
                final = posixpath.join(folder, f"{stem}-{path_hash}.warc.gz")
                passing = f"{final}.{uuid.uuid4().hex}"
                out.create_dir(folder)
                offsets, at = [], 0
                with disk.open_input_stream(place, compression=None) as raw, out.open_output_stream(passing, compression=None) as sink:
                    for _, head, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        member = gzip.compress(b"".join([head, b"\r\n", block, END.encode()]), LEVEL, mtime=0)
                        sink.write(member)
                        offsets.append((at, len(member)))
                        at += len(member)
                out.move(passing, final)
                address = posixpath.join(archives, posixpath.basename(final))
                starts, lengths = zip(*offsets, strict=True) if offsets else ((), ())
                yield pa.record_batch(
                    [pa.array([address] * len(offsets), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    ["file", "offset", "length"],
                )

    # The content column is not selected, so this only lists the files.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    index = posixpath.join(target, "index")
    files.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(rewrite, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record that ``index`` points to, read by itself: page_id, payload_bytes,
    payload_digest, record_type, refers_to. The payload of a response is checked against
    the SHA-256 digest in its header, if it has one. Records of other tools have no page id
    where theirs is no page number, and their revisits have no payload size."""

    def number(urn: str | None) -> int | None:
        return int(urn.rpartition(":")[2].rstrip(">")) if urn and urn.startswith("<urn:page:") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for address, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if address != name:
                    disk, place = fs.FileSystem.from_uri(address)
                    name, file = address, disk.open_input_file(place)
                file.seek(offset)
                fields, _, block = next(read_records(io.BytesIO(gzip.decompress(file.read(length)))))
                method, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
                size = int(fields["payload-length"]) if "payload-length" in fields else None
                if fields["warc-type"] == "response":
                    payload = block.partition(END.encode())[2]
                    size, found = len(payload), hashlib.sha256(payload).hexdigest()
                    if method == "sha256" and digest != found:
                        raise ValueError(f"the payload of {fields.get('warc-record-id')} has changed")
                    digest = found
                rows.append((number(fields.get("warc-record-id")), size, digest, fields["warc-type"], number(fields.get("warc-refers-to"))))
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )

    return index.select("file", "offset", "length").mapInArrow(read, RECORD)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, normalise the archives and read them back."""
    folder = run_dir(spark, "warc")
    streams = posixpath.join(folder, "streams")
    write_archives(with_first_copies(read_table(spark, tables_dir, "pages")), streams)
    return read_archives(normalise(spark, streams, folder))
