"""Write pages as WARC archives, and read them back.

The writer is deterministic: the same pages give the same archives, whatever the
layout of the input.  Records are sorted by a hash of their id and cut into shards
of equal hash ranges; a shard rolls to a new file once the compressed size reaches
a limit.  Headers and digests are made anew from the payload.  Of equal payloads
one is stored; the others become revisit records that refer to it.

Tasks write under temporary names.  Once all have finished, the files named by
successful tasks are renamed and listed in a manifest, which is written last:
readers take only what the manifest lists, so failed or repeated tasks leave
nothing visible.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeon.config import work_dir

MANIFEST = "manifest.json"
# Text in a shard, and compressed size at which it rolls to a new file: several files a shard.
SHARD_TEXT, FILE_BYTES = 1 << 30, 1 << 26
RECORD_URN = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response record, or a revisit if ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URN}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # White space and control characters would break the header line.
        head.insert(3, "WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{RECORD_URN}{refers_to}>"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a full address, so that a bare path means Spark's own file system everywhere."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    scheme = {"s3a": "s3", "s3n": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{uri.getRawPath()}"


def _written(folder: str, file_bytes: int, date: str):
    """Write each shard's records to temporary files and report the files."""

    def run(batches):
        store, root = FileSystem.from_uri(folder)
        attempt = uuid.uuid4().hex
        files, out, shard = [], None, None
        last, revisits = None, {}
        for batch in batches:
            for at, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != last:
                    last, revisits = page_id, {}
                if digest is not None:
                    revisits[digest] = refers_to
                    continue
                payload = (html or "").encode("utf-8", "replace")
                if out and (at != shard or files[-1]["bytes"] >= file_bytes):
                    out.close()
                    out = None
                if not out:
                    number = files[-1]["number"] + 1 if files and at == shard else 0
                    shard = at
                    name = f"{at:06d}-{number:05d}.warc.gz"
                    files.append({"name": name, "temporary": f"{name}.{attempt}.tmp", "number": number, "records": 0, "bytes": 0})
                    out = store.open_output_stream(f"{root}/{files[-1]['temporary']}", compression=None)
                refers = revisits.get(hashlib.sha1(payload).hexdigest()) if revisits else None
                files[-1]["bytes"] += out.write(record(page_id, url, payload, refers, date))
                files[-1]["records"] += 1
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist(
            files, pa.schema([("name", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        )

    return run


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    shards: int | None = None,
    file_bytes: int | None = None,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> list[dict]:
    """Write pages (page_id, url, html) as archives in a new ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is stored and the others refer to it; rows that share that id
    are all stored.  A null html is an empty payload; a page without an id is
    always stored.  ``shards`` defaults to one per GB of text, but at least
    one per core, and ``file_bytes`` to 64 MB.  Returns the manifest: name, records
    and bytes of every file.
    """
    folder = qualified(spark, folder)
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    if shards is None:
        size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
        shards = max(spark.sparkContext.defaultParallelism, size // SHARD_TEXT)
    payload = F.coalesce("html", F.lit(""))
    digests = pages.where(F.col("page_id").isNotNull() & (F.octet_length(payload) >= min_revisit_bytes)).select(
        "page_id", F.sha1(payload.cast("binary")).alias("digest")
    )
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # The notes on revisits travel to the writer beside the pages, ahead of the page they are about.
    rows = pages.unionByName(revisits, allowMissingColumns=True).withColumn("place", F.xxhash64("page_id"))
    share = F.shiftrightunsigned("place", 11) / float(2**53)
    rows = rows.withColumn("shard", F.floor((share + F.when(F.col("place") < 0, -0.5).otherwise(0.5)) * shards).cast("int"))
    files = (
        rows.repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "place", "page_id", F.col("digest").isNull(), "url", F.xxhash64("html"))
        .select("shard", "page_id", "url", "html", "digest", "refers_to")
        .mapInArrow(_written(folder, file_bytes or FILE_BYTES, date), "name string, temporary string, records long, bytes long")
        .collect()
    )
    manifest = []
    for f in sorted(files):
        store.move(f"{root}/{f['temporary']}", f"{root}/{f['name']}")
        manifest.append({"name": f["name"], "records": f["records"], "bytes": f["bytes"]})
    with store.open_output_stream(f"{root}/{MANIFEST}.tmp", compression=None) as out:
        out.write(json.dumps(manifest, indent=1).encode())
    store.move(f"{root}/{MANIFEST}.tmp", f"{root}/{MANIFEST}")
    return manifest


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after another."""
    left = b""
    while True:
        left = left or stream.read(1 << 20)
        if not left:
            return
        expand, parts = zlib.decompressobj(31), []
        while not expand.eof:
            if not left:
                left = stream.read(1 << 20)
                if not left:
                    raise ValueError("archive ends inside a record")
            parts.append(expand.decompress(left))
            left = expand.unused_data
        yield b"".join(parts)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record headers, HTTP headers and payload of one record; names in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(_fields(head))
    block = rest[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, dict(_fields(http)), payload


def _fields(head: bytes) -> Iterator[tuple[str, str]]:
    for line in head.decode().split("\r\n")[1:]:
        name, _, value = line.partition(":")
        yield name.lower(), value.strip()


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(RECORD_URN)
    return int(number) if number else None


def _read(folder: str, with_payload: bool):
    def run(batches):
        store, root = FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
        names = [f.split()[0] for f in RECORDS.split(", ")] + ["payload"] * with_payload

        def table(rows):
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in members(stream):
                        head, http, payload = parse(data)
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        if head["warc-type"] == "response" and _digest(payload) != digest:
                            raise ValueError(f"{name}: payload of {head['warc-record-id']} does not match its digest")
                        row = (_page(head["warc-record-id"]), head.get("warc-target-uri"), int(http["content-length"]), digest, head["warc-type"], _page(head.get("warc-refers-to")))
                        rows.append(row + (payload,) * with_payload)
                        size += len(payload) if with_payload else 100
                        if size > 8 << 20:
                            yield table(rows)
                            rows, size = [], 0
                yield table(rows)

    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records of all archives in the folder's manifest, one task per file.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type, refers_to, and the stored payload on request.
    """
    folder = qualified(spark, folder)
    store, root = FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{MANIFEST}", compression=None) as stream:
        names = [(f["name"],) for f in json.loads(stream.read())]
    files = spark.createDataFrame(names, "name string").repartition(max(1, len(names)))
    return files.mapInArrow(_read(folder, with_payload), RECORDS + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the stored pages in the shared work folder and list the records."""
    folder = work_dir(spark, "warc")
    write_archives(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
