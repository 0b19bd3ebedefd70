"""Web archives: write pages as WARC records in sorted shards, and read them back.

Pages are split into ranges of their ids. Each range is one task's work: it writes its
records in id order, each a gzip member of its own, and begins a new file when the
current one is large enough. Names, headers and digests depend on the pages alone, so
writing again gives the same files.

A file is written under a temporary name and renamed when it is complete, so a task that
runs twice leaves whole files only. A manifest lists the files that belong to the archive;
readers take those and no others.

A page whose payload an earlier record has becomes a "revisit": headers and a reference,
without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.stored import per_batch

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Header of an address that can't stand in an archive as it is.
OWN_ADDRESS = "X-Page-Address"
MANIFEST = "file string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response in it, compressed."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:
        allowed = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
        headers.append(("WARC-Target-URI", allowed))
        if allowed != url:
            # What stands in the page's own address is only known if all of it is escaped.
            headers.append((OWN_ADDRESS, quote(url, safe="")))
    headers.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        headers += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = http if refers_to is not None else http + payload
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress(text.encode() + block + b"\r\n\r\n") + member.flush()


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _id_ranges(pages: DataFrame, shard_bytes: int) -> tuple[list[float], int]:
    """Bounds that split the page ids into ranges of about ``shard_bytes`` of payload each.

    From a sample that a hash of the id picks: the same at every run, and bounded by the number of ranges.
    """
    total = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    if shards == 1:
        return [], 1
    picked = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(100 * shards)
    ids = sorted(row[0] for row in picked.collect())
    bounds = sorted({float(ids[len(ids) * i // shards]) for i in range(1, shards)}) if ids else []
    return bounds, len(bounds) + 1


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """Pages whose payload another page has too, with the page that keeps it: the one with the largest id."""
    large = pages.where(F.octet_length("payload") >= least).select("page_id", "key")
    keepers = large.groupBy("key").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    return large.join(keepers.withColumnRenamed("key", "kept"), F.col("key") == F.col("kept")).where("page_id < keeper").select("page_id", "key", "keeper").distinct()


def write_archive(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_revisit_bytes: int = 1000,
    shard_bytes: int = 16_000_000,
    file_bytes: int = 64_000_000,
    date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row to ``folder`` and return the manifest: ``file``, ``records`` and ``bytes``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
    largest id has the payload and the others refer to it. Null payloads are empty. Rows with a
    null id come first, always with their payload; repeated rows of the largest id all keep it.
    """
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit("").cast("binary")).alias("payload"),
    )
    bounds, shards = _id_ranges(pages, shard_bytes)
    keyed = pages.withColumn("key", F.sha2("payload", 256))
    # References travel to the page's range as rows of their own and stand before it there, so pages are shuffled once.
    references = _revisits(keyed, least_revisit_bytes)
    rows = keyed.withColumn("keeper", F.lit(None).cast("long")).withColumn("is_page", F.lit(True)).unionByName(
        references.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    rows = rows.withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(-1e300)))
    if bounds:
        ranges = Bucketizer(splits=[-float("inf"), *bounds, float("inf")], inputCol="place", outputCol="shard")
        rows = ranges.transform(rows)
    else:
        rows = rows.withColumn("shard", F.lit(0.0))
    rows = rows.withColumn("shard", F.col("shard").cast("int")).drop("place").repartitionById(shards, F.col("shard"))
    rows = rows.sortWithinPartitions("shard", "page_id", "is_page", "key", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        done: list[tuple[str, int, int]] = []
        out, name, partial, records, size, numbers = None, "", "", 0, 0, 0
        current, keepers = None, {}

        def close() -> None:
            out.close()
            system.move(partial, f"{root}/{name}")
            done.append((name, records, size))

        for batch in batches:
            for page_id, url, payload, key, keeper, is_page, shard in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "key", "keeper", "is_page", "shard")), strict=True):
                if page_id.as_py() != current:
                    current, keepers = page_id.as_py(), {}
                if not is_page.as_py():
                    keepers[key.as_py()] = keeper.as_py()
                    continue
                record = _record(current, url.as_py(), payload.as_py(), keepers.get(key.as_py()), date)
                if out is not None and size + len(record) > file_bytes:
                    close()
                    out = None
                if out is None:
                    name = f"pages-{shard.as_py():06d}-{numbers:04d}.warc.gz"
                    partial = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out, records, size, numbers = system.open_output_stream(partial, compression=None), 0, 0, numbers + 1
                out.write(record)
                records, size = records + 1, size + len(record)
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["file", "records", "bytes"])

    manifest = rows.mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive."""
    view = memoryview(data)
    while view:
        member = zlib.decompressobj(31)
        record = member.decompress(view)
        view = view[len(view) - len(member.unused_data) :]
        head, _, rest = record.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def _page(name: str | None) -> int | None:
    number = name.rpartition(":")[2].rstrip(">") if name else ""
    return int(number) if number else None


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: page, url, payload and its size and SHA-1, kind of record and what it refers to.

    A revisit has no payload of its own; its size and digest come from its headers. Those of a
    response are computed from its payload, and a digest that differs from its header is an error.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    names = [row[0] for row in manifest.select("file").orderBy("file").toLocalIterator()]
    if not names:
        return spark.createDataFrame([], RECORD)
    files = spark.read.format("binaryFile").load([f"{folder}/{name}" for name in names]).select("content")

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for content in batch.column("content"):
            for headers, block in _records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                kind = headers["WARC-Type"]
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                size = int(http.rpartition(b"Content-Length: ")[2]) if kind == "revisit" else len(payload)
                url = unquote(headers[OWN_ADDRESS]) if OWN_ADDRESS in headers else headers.get("WARC-Target-URI")
                rows.append((_page(headers["WARC-Record-ID"]), url, size, digest, kind, _page(headers.get("WARC-Refers-To")), payload if kind == "response" else None))
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in RECORD.split(", ")])

    return files.mapInArrow(per_batch(parse), RECORD)
